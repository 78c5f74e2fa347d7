"""Signatures for common licenses, ordered from strongest to weakest evidence.

Each rule is a label and a regex over lowercase words without punctuation, so ``2.0`` becomes
``2 0``. The label ``-`` marks false positives. Uppercase tokens are expanded from ``_PATTERN_MACROS``.
"""

from __future__ import annotations

import re

from daybook.llm.licenses import EvidenceKind, Signature

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "UNDER": "(licen[sc]ed|released|distributed|available|published|provided) under (the terms of )?(the |an? )?",
    "VERSION": "(version |v |v)?",
    "FSF": "(as published by the free software foundation )?(either )?",
    "LATER": "(of the licen[sc]e )?or (at your option )?(any )?later( version)?",
    "SPDX": "<spdx> license identifier",
    "CCURL": "<creativecommons> org",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(s|atives|ative works)",
}

_RULES = {
    EvidenceKind("denial", 60, 0.0): r"""
        -               (not|no longer|never) (licen[sc]ed|released|available) <under> (the |an? )?\w+( \w+)?
        -               (is|are|was) not (yet )?in the public <domain>
        -               <incompatible|compatible> with (the )?(gnu )?[al]?gpl(v\d)?
        -               (driver s|drivers|driving|fishing|marriage) <license|licence>
    """,
    EvidenceKind("tag", 50, 1.0): r"""
        0bsd            SPDX 0bsd
        afl-3           SPDX afl 3 0
        agpl-3          SPDX agpl 3 0( only)?
        agpl-3-or-later SPDX agpl 3 0 or later
        apache-1.1      SPDX apache 1 1
        apache-2        SPDX apache 2 0
        artistic-2      SPDX artistic 2 0
        boost-1         SPDX bsl 1 0
        bsd-2-clause    SPDX bsd 2 clause
        bsd-3-clause    SPDX bsd 3 clause
        bsd-4-clause    SPDX bsd 4 clause
        busl-1.1        SPDX busl 1 1
        cc-by           SPDX cc by \d \d
        cc-by-nc        SPDX cc by nc \d \d
        cc-by-nc-nd     SPDX cc by nc nd \d \d
        cc-by-nc-sa     SPDX cc by nc sa \d \d
        cc-by-nd        SPDX cc by nd \d \d
        cc-by-sa        SPDX cc by sa \d \d
        cc0             SPDX cc0 1 0
        cddl            SPDX cddl 1 [01]
        epl-1           SPDX epl 1 0
        epl-2           SPDX epl 2 0
        eupl            SPDX eupl 1 [012]
        gfdl            SPDX gfdl 1 [123]
        gpl-2           SPDX gpl 2 0( only)?
        gpl-2-or-later  SPDX gpl 2 0 or later
        gpl-3           SPDX gpl 3 0( only)?
        gpl-3-or-later  SPDX gpl 3 0 or later
        isc             SPDX isc
        lgpl-2.1        SPDX lgpl 2 1
        lgpl-3          SPDX lgpl 3 0
        mit             SPDX mit
        mit-0           SPDX mit 0
        mpl-2           SPDX mpl 2 0
        ms-pl           SPDX ms pl
        odbl            SPDX odbl 1 0
        ofl             SPDX ofl 1 [01]
        unlicense       SPDX unlicense
        wtfpl           SPDX wtfpl
        zlib            SPDX zlib
    """,
    EvidenceKind("link", 40, 0.9): r"""
        agpl-3          <gnu> org licenses agpl
        apache-2        <apache> org licenses license 2 0
        artistic-2      <perlfoundation> org artistic license 2 ?0
        boost-1         <boost> org license 1 0
        bsd-2-clause    <opensource> org licenses? bsd 2 clause
        bsd-3-clause    <opensource> org licenses? bsd 3 clause
        cc-by           CCURL licenses by \d \d
        cc-by-nc        CCURL licenses by nc \d \d
        cc-by-nc-nd     CCURL licenses by nc nd \d \d
        cc-by-nc-sa     CCURL licenses by nc sa \d \d
        cc-by-nd        CCURL licenses by nd \d \d
        cc-by-sa        CCURL licenses by sa \d \d
        cc0             CCURL publicdomain zero
        public-domain   CCURL publicdomain mark
        epl-1           <eclipse> org legal epl v10
        epl-2           <eclipse> org legal epl (2 0|v20)
        gfdl            <gnu> org (licenses|copyleft) fdl
        gpl-2           <gnu> org licenses (old licenses )?gpl 2 0
        gpl-3           <gnu> org licenses gpl 3 0
        isc             <opensource> org licenses? isc
        lgpl-2.1        <gnu> org licenses (old licenses )?lgpl 2 1
        lgpl-3          <gnu> org licenses lgpl 3 0
        lppl            latex project org <lppl>
        mit             <opensource> org licenses? mit
        mpl-2           <mozilla> org (en us )?mpl 2 0
        odbl            <opendatacommons> org licenses odbl
        odc-by          <opendatacommons> org licenses by
        pddl            <opendatacommons> org licenses pddl
        ofl             scripts sil org <ofl>
        ogl-uk          <nationalarchives> gov uk doc open government licence
        unlicense       <unlicense> org
    """,
    EvidenceKind("text", 30, 0.95): r"""
        0bsd            for any purpose with or without <fee> is hereby granted the software is provided
        agpl-3          remote network <interaction> use with the gnu general public license
        apache-1.1      this product includes software developed by the <apache> software foundation
        apache-2        terms and conditions for use <reproduction> and distribution 1 definitions
        artistic        maintains some <semblance> of artistic control over the development of the package
        beerware        you can buy me a <beer> in return
        boost-1         to any person or <organization> obtaining a copy of the software and accompanying documentation
        bsd             <redistribution> and use in source and binary forms with or without modification are permitted
        bsd-2-clause    <redistribution> and use in source and binary forms( \S+){30,80} distribution this software is
        bsd-3-clause    <redistribution> and use in source and binary forms( \S+){30,110} to endorse or promote products
        bsd-4-clause    <redistribution> and use in source( \S+){30,90} all advertising materials( \S+){9,70} products
        cc0             to the extent possible under law( \S+){1,12} <waived> all copyright and related
        epl-1           the accompanying program is provided under the terms of this <eclipse> public license
        gfdl            with no <invariant> sections no front cover texts and no back cover texts
        gpl-2           the licenses for most software are designed to take away your <freedom> to share and change it
        gpl-3           the gnu general public license is a free <copyleft> license for software and other kinds
        isc             for any purpose with or without <fee> is hereby granted provided that the above copyright notice
        json            the software shall be used for good not <evil>
        lgpl-3          this version of the gnu <lesser> general public license incorporates the terms and conditions
        mit             permission is <hereby> granted free of charge to any person obtaining a copy of this software
        mpl-1.1         the contents of this file are subject to the <mozilla> public license version 1 1
        mpl-2           this source code form is subject to the terms of the <mozilla> public license
        ms-pl           this license <governs> use of the accompanying software if you use the software you accept
        ofl             to any person obtaining a copy of the <font> software
        openssl         this product includes software developed by the <openssl> project
        postgresql      for any purpose without <fee> and without a written agreement is hereby granted
        psf             this license agreement is between the <python> software foundation
        public-domain   the author <disclaims> copyright to this source code
        unicode         to any person obtaining a copy of the <unicode> data files
        unlicense       this is free and <unencumbered> software released into the public domain
        w3c             by obtaining and or copying this work you the <licensee> agree
        zlib            the origin of this software must not be <misrepresented>
    """,
    EvidenceKind("name", 20, 0.8): r"""
        0bsd            (zero|0) clause <bsd>( LICENSE)?
        0bsd            <bsd> zero clause
        afl             <academic> free LICENSE
        afl-3           <academic> free LICENSE (afl )?VERSION3
        agpl-3          (gnu )?<affero> (general public LICENSE|gpl)( FSFVERSION3( 0)?)?
        agpl-3          <agplv3|agpl3>
        agpl-3          <agpl> VERSION3
        agpl-3-or-later (gnu )?<affero> general public LICENSE FSFVERSION3( 0)? LATER
        apache          <apache> (software )?LICENSE
        apache-1.1      <apache> (software )?LICENSE VERSION1 1
        apache-2        <apache> (software )?LICENSE VERSION2( 0)?
        apache-2        <apache> VERSION2( 0)? LICENSEd?
        apache-2        UNDER<apache> VERSION2( 0)?
        apache-2        (licence|licencia) <apache> (versión |VERSION)2
        apache-2        <apache> lizenz VERSION2
        artistic        <artistic> LICENSE VERSION1
        artistic        under the same terms as <perl> itself
        artistic-2      <artistic> LICENSE VERSION2
        beerware        <beerware|beer>( ware)? LICENSE
        blueoak         blue <oak> model LICENSE
        boost-1         <boost> software LICENSE
        bsd             <bsd> (style )?LICENSEd?
        bsd-2-clause    (2 clause|two clause|simplified) <bsd>( LICENSE)?
        bsd-2-clause    <bsd> (2|two) clause
        bsd-2-clause    <freebsd> LICENSE
        bsd-3-clause    (3 clause|three clause|new|revised|modified) <bsd>( LICENSE)?
        bsd-3-clause    <bsd> (3|three) clause
        bsd-4-clause    (4 clause|four clause|original) <bsd> LICENSE
        bsd-4-clause    <bsd> (4|four) clause
        busl-1.1        business source <license|licence>
        cc-by           <cc> by( \d \d)?
        cc-by           creative <commons> (attribution|namensnennung|atribución|reconocimiento)
        cc-by-nc        <cc> by nc( \d \d)?
        cc-by-nc        (creative commons )?<attribution> NONCOMMERCIAL
        cc-by-nc        (creative commons )?<namensnennung> nicht ?kommerziell
        cc-by-nc        (creative commons )?<attribution> pas d( |’)utilisation commerciale
        cc-by-nc        (creative commons )?<atribución|reconocimiento> no ?comercial
        cc-by-nc-nd     <cc> by nc nd( \d \d)?
        cc-by-nc-nd     (creative commons )?<attribution> NONCOMMERCIAL NODERIVATIVES
        cc-by-nc-sa     <cc> by nc sa( \d \d)?
        cc-by-nc-sa     (creative commons )?<attribution> NONCOMMERCIAL SHAREALIKE
        cc-by-nd        <cc> by nd( \d \d)?
        cc-by-nd        (creative commons )?<attribution> NODERIVATIVES
        cc-by-nd        (creative commons )?<namensnennung> keine bearbeitung(en)?
        cc-by-sa        <cc> by sa( \d \d)?
        cc-by-sa        (creative commons )?<attribution> SHAREALIKE
        cc-by-sa        (creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
        cc-by-sa        (creative commons )?<attribution> partage dans les mêmes conditions
        cc-by-sa        (creative commons )?<atribución|reconocimiento> compartir ?igual
        cc0             <cc0>( 1 0)?( universal)?( public domain dedication)?
        cc0             creative <commons> zero
        cddl            common development and distribution <license|licence>
        cddl            <cddl>( VERSION1 [01])?
        cdla            community data <license> agreement
        cecill          <cecill>( [bc])?
        cpl             common public <license|licence>
        ecl             <educational> community LICENSE
        elastic         <elastic> LICENSE
        epl             <eclipse> public LICENSE
        epl-1           <eclipse> public LICENSE VERSION1
        epl-2           <eclipse> public LICENSE VERSION2
        epl-2           <epl> VERSION2 0
        etalab          licence <ouverte>
        eupl            european union public <license|licence>
        eupl            <eupl>( VERSION1 [012])?
        gfdl            <gnu> (free documentation LICENSE|fdl)
        gfdl            <gfdl>
        gpl             (gnu )?general public <license|licence>
        gpl             (gnu |UNDER)<gpl>
        gpl             <gpl> LICENSEd?
        gpl             licence publique générale <gnu>
        gpl             licencia pública general (de )?<gnu>
        gpl-1           (gnu )?general public <license|licence> FSFVERSION1
        gpl-2           (gnu )?general public <license|licence> (gpl )?FSFVERSION2( 0)?
        gpl-2           version 2 of the <gnu> general public LICENSE
        gpl-2           (gnu |UNDER)?<gpl> VERSION2( 0)?
        gpl-2           <gplv2|gpl2>
        gpl-2-or-later  (gnu )?general public <license|licence> FSFVERSION2( 0)? LATER
        gpl-2-or-later  <gplv2> LATER
        gpl-3           (gnu )?general public <license|licence> (gpl )?FSFVERSION3( 0)?
        gpl-3           version 3 of the <gnu> general public LICENSE
        gpl-3           (gnu |UNDER)?<gpl> VERSION3( 0)?
        gpl-3           <gplv3|gpl3>
        gpl-3-or-later  (gnu )?general public <license|licence> FSFVERSION3( 0)? LATER
        gpl-3-or-later  <gplv3> LATER
        hippocratic     <hippocratic> LICENSE
        isc             <isc> LICENSEd?
        lgpl            (gnu )?<lesser|library> (gnu )?(general public LICENSE|gpl)
        lgpl            <lgpl>
        lgpl-2          (gnu )?<library> general public LICENSE FSFVERSION2( 0)?( LATER)?
        lgpl-2.1        (gnu )?<lesser> general public LICENSE FSFVERSION2 1( LATER)?
        lgpl-2.1        <lgpl> VERSION2 1
        lgpl-2.1        <lgplv2> 1
        lgpl-3          (gnu )?<lesser> general public LICENSE FSFVERSION3( 0)?( LATER)?
        lgpl-3          <lgpl> VERSION3
        lgpl-3          <lgplv3|lgpl3>
        lppl            <latex> project public LICENSE
        mit             <mit> (x11 |style )?LICENSEd?
        mit             UNDER<mit>
        mit             (license|licence|licencia) <mit>
        mit             unter der mit <lizenz>
        mit             <expat> LICENSE
        mit-0           (UNDER)?<mit> no attribution
        mpl             <mozilla> public LICENSE
        mpl-1.1         <mozilla> public LICENSE VERSION1 1
        mpl-2           <mozilla> public LICENSE VERSION2
        mpl-2           <mpl> VERSION2
        ms-pl           <microsoft> public LICENSE
        ms-rl           microsoft <reciprocal> LICENSE
        mulan           <mulan> (permissive software LICENSE|psl)
        ncsa            <ncsa> open source LICENSE
        odbl            open database <license|licence>
        odbl            <odbl>
        odc-by          open data <commons> attribution LICENSE
        ofl             open <font> LICENSE
        ogl-uk          open government <licence>
        openrail        <openrail>( m)?
        openssl         <openssl> LICENSE
        osl             open software <license|licence>
        pddl            public domain <dedication> and LICENSE
        php             <php> LICENSE
        polyform        <polyform> (noncommercial|shield|strict|perimeter|small business)
        postgresql      <postgresql> LICENSE
        psf             <python> software foundation LICENSE
        ruby            <ruby> LICENSE
        sspl            server side public <license|licence>
        unlicense       the <unlicense>
        upl             universal <permissive> LICENSE
        w3c             <w3c> software (and document )?(notice and )?LICENSE
        wtfpl           <wtfpl>
        zlib            <zlib> (libpng )?LICENSE
        zpl             <zope> public LICENSE
    """,
    EvidenceKind("claim", 10, 0.5): r"""
        no-training     (may|must) not be used (for|to) <train|training> (of )?(\w+ ){0,3}(models?|systems?)
        no-training     text and data <mining> (rights )?(is |are )?(reserved|prohibited)
        noncommercial   for (personal (and )?)?(non )<commercial> (use|purposes) only
        noncommercial   for <noncommercial> (use|purposes) only
        noncommercial   <commercial> use is (strictly )?(prohibited|forbidden|not permitted|not allowed)
        proprietary     all rights <reserved>
        proprietary     alle rechte <vorbehalten>
        proprietary     tous droits <réservés>
        proprietary     todos los derechos <reservados>
        proprietary     todos os direitos <reservados>
        proprietary     tutti i diritti <riservati>
        proprietary     <proprietary> and confidential
        proprietary     <unauthorized|unauthorised> (copying|reproduction|distribution)( \w+){0,8} prohibited
        proprietary     no part of this \w+ may be <reproduced>
        proprietary     end user <license|licence> agreement
        public-domain   (released|placed|dedicated) (in|into|to) the public <domain>
        public-domain   (is|are) in the public <domain>
        research-only   for (academic )?<research> (use|purposes) only
    """,
}


def _expand_macros(pattern: str) -> str:
    return re.sub(
        "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
    )


SIGNATURES = tuple(
    Signature(None if label == "-" else label, kind, _expand_macros(pattern))
    for kind, lines in _RULES.items()
    for label, pattern in (
        line.split(maxsplit=1) for line in lines.strip().splitlines()
    )
)
