"""Decode raw CSV lines and parse their cells into typed values.

Malformed input yields null, so that an invalid line can be reported instead of failing
the job. Whitespace is not trimmed.
"""

from __future__ import annotations

import re
from enum import Enum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column
from daybook.schemas import DATE, INT, LONG, TEXT

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

UTF_8 = "utf-8"
WINDOWS_1252 = "cp1252"


class DateFormat(Enum):
    """Date formats used by feeds. Years have four digits; days and months have one or two."""

    ISO = "{year}-{month}-{day}"
    DAY_FIRST = "{day}-{month}-{year}"
    DOTTED = r"{day}\.{month}\.{year}"


def decode(raw: ColumnOrName, encoding: str) -> Column:
    """Decode UTF-8 or any single-byte encoding, returning null if any byte is invalid."""
    if encoding == UTF_8:
        return F.try_validate_utf8(as_column(raw).cast(TEXT))

    # Spark supports few encodings. Decode as Latin-1, which maps each byte to the same code point,
    # then translate only the characters that differ in the requested encoding.
    charmap = {
        chr(byte): bytes([byte]).decode(encoding, errors="ignore")
        for byte in range(256)
    }
    undefined = "".join(byte for byte, char in charmap.items() if not char)
    replacements = {
        byte: char for byte, char in charmap.items() if char and char != byte
    }
    latin1_text = F.decode(raw, "ISO-8859-1")
    all_defined = F.translate(latin1_text, undefined, "") == latin1_text
    return F.when(
        all_defined,
        F.translate(latin1_text, "".join(replacements), "".join(replacements.values())),
    )


def split_cells(line: ColumnOrName, separator: str) -> Column:
    """Split a line into unquoted cells, returning null for malformed quoting or an embedded line break.

    A cell must either contain no double quotes or be fully quoted with inner quotes doubled.
    """
    line = as_column(line)
    sep_pattern = re.escape(separator)
    # Possessive quantifiers never backtrack, so matching time is linear in the line length.
    cell_pattern = (
        rf'{sep_pattern}(?:"((?:[^"\r\n]++|"")*+)"|([^"{sep_pattern}\r\n]*+))'
    )
    prefixed_line = F.concat(F.lit(separator), line)
    # Cells cannot contain line breaks, so a newline can safely replace the separators outside quotes.
    newline_delimited = F.replace(
        F.regexp_replace(prefixed_line, cell_pattern, "\n$1$2"), F.lit('""'), F.lit('"')
    )
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return F.when(is_plain, F.split(line, sep_pattern)).when(
        prefixed_line.rlike(rf"\A(?:{cell_pattern})++\z"),
        F.split(F.substr(newline_delimited, F.lit(2)), "\n"),
    )


def lower_ascii(name: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, since schema column names contain no other letters."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def parse_date(text: ColumnOrName, date_format: DateFormat = DateFormat.ISO) -> Column:
    date_pattern = date_format.value.format(
        year="(?<year>(?!0000)[0-9]{4})",
        month="(?<month>[0-9]{1,2})",
        day="(?<day>[0-9]{1,2})",
    )
    text = as_column(text)
    anchored_pattern = rf"\A{date_pattern}\z"
    iso = (
        text
        if date_format is DateFormat.ISO
        else F.regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
    )
    return F.when(text.rlike(anchored_pattern), iso.try_cast(DATE))


def parse_number(text: ColumnOrName, number_type: str) -> Column:
    """Parse an integer or a decimal. Decimals are rounded half away from zero to the type's scale."""
    text = as_column(text)
    pattern = INTEGER_PATTERN if number_type in (INT, LONG) else DECIMAL_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(number_type))


def parse_cell(text: ColumnOrName, data_type: str, date_format: DateFormat) -> Column:
    if data_type == TEXT:
        return as_column(text)
    return (
        parse_date(text, date_format)
        if data_type == DATE
        else parse_number(text, data_type)
    )
