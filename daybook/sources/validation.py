"""Bind delivered lines to a table's columns by header name, and check lines and files.

A bad line gets the first of these reasons that applies:

``header``    the first line is unreadable, names an unknown or repeated column or lacks a
              required one; the file's other lines then go unchecked
``encoding``  bytes that the feed's encoding does not define
``shape``     broken quoting, a line break, or another number of cells than the header has
``missing``   an empty cell in a required column
``date``      no calendar date in the feed's layout
``number``    no plain number, or one beyond the column's type
``length``    more characters than the column allows

A file with any bad line is refused whole. Empty lines after the header are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.cells import decode, lower_ascii, parse_cell, split_cells
from daybook.operators.skew import join_lookup
from daybook.operators.upsert import SUPPLIED
from daybook.schemas import DATE, TEXT, Field, TableSpec
from daybook.sources.deliveries import SourceFiles
from daybook.sources.feeds import Feed
from daybook.storage.scratch import checkpoint, stage

REJECTION_REASONS = (
    "header",
    "encoding",
    "shape",
    "missing",
    "date",
    "number",
    "length",
)


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of validating a feed's files."""

    # One row for each file: accepted, data_lines, bad_lines, first_bad_line, first_reason and reasons.
    verdicts: DataFrame
    # The typed data lines of the accepted files, each with its file and line number.
    rows: DataFrame


def check_files(
    files: SourceFiles, feed: Feed, keep: Callable[[DataFrame], DataFrame] = stage
) -> ValidationResult:
    """Parse every line once and ``keep`` the result, then accept or refuse each file by its lines."""
    staged = keep(validate_lines(files, feed).drop("line_bytes"))
    found = ", ".join(
        f"IF(any(reason = '{reason}'), '{reason}', NULL)"
        for reason in sorted(REJECTION_REASONS)
    )
    listed = _sql_array(list(REJECTION_REASONS))
    place = f"int(array_position({listed}, reason)) - 1"
    verdicts = checkpoint(
        staged.groupBy(*files.file_columns).agg(
            F.expr("count(reason) = 0 AS accepted"),
            F.expr("count_if(NOT is_header) AS data_lines"),
            F.expr("count(reason) AS bad_lines"),
            F.expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
            # A number for the reason keeps this a hash aggregation.
            F.expr(
                f"get({listed}, min_by({place}, line_no) FILTER (WHERE reason IS NOT NULL)) AS first_reason"
            ),
            F.expr(f"nullif(concat_ws(',', {found}), '') AS reasons"),
        )
    )
    refused = verdicts.filter("NOT accepted").select("file_name")
    data_lines = staged.filter("NOT is_header").drop("is_header", "reason")
    rows = join_lookup(
        data_lines, refused, ["file_name"], "left_anti", size=files.max_files
    )
    return ValidationResult(verdicts, rows)


def bad_lines(files: SourceFiles, feed: Feed) -> DataFrame:
    """Every bad line, unchanged, with its position and ``reason``."""
    # A filter on the reason would be pushed below the parsing and repeat it for every column.
    only_if_bad = "explode(IF(reason IS NULL, NULL, array(reason))) AS reason"
    return validate_lines(files, feed).selectExpr(*files.lines.columns, only_if_bad)


def validate_lines(files: SourceFiles, feed: Feed) -> DataFrame:
    """Add the typed columns, ``is_header`` and a ``reason`` that is null for a good line.

    Lines for a table with a key also say which columns their file supplied.
    """
    table = feed.table
    findings = (
        ["is_header", "reason", SUPPLIED] if table.key else ["is_header", "reason"]
    )
    # A bound header is as large as one ordinary lookup row for each column.
    size = files.max_files * len(table.fields)
    cells = {
        f"{name}_text": F.expr(f"nullif(get(cells, positions[{index}]), '')")
        for index, name in enumerate(table.columns)
    }
    values = {
        field.name: parse_cell(f"{field.name}_text", field.type, feed.dates)
        for field in table.fields
    }
    return (
        join_lookup(
            files.lines,
            map_headers_to_columns(files.headers, feed),
            ["file_name"],
            "inner",
            size=size,
        )
        .withColumn("is_header", F.expr("line_no = header_line_no"))
        .filter("is_header OR length(line_bytes) > 0")
        .withColumn("text", decode("line_bytes", feed.encoding))
        .withColumn("cells", split_cells("text", feed.separator))
        .withColumns(cells)
        .withColumns(values)
        .withColumn("reason", _rejection_reason(table))
        .selectExpr(*files.lines.columns, *findings, *table.columns)
    )


def map_headers_to_columns(headers: DataFrame, feed: Feed) -> DataFrame:
    """For each file, the column names it supplies and each declared column's cell position.

    The names are null if the header is bad. A column that the file lacks has position -1.
    """
    declared = _sql_array(feed.table.columns)
    required = _sql_array([field.name for field in feed.table.fields if field.required])
    # The intersection drops unknown and repeated names alike.
    good = f"size(array_intersect(names, {declared})) = size(names) AND size(array_except({required}, names)) = 0"
    names = split_cells(
        lower_ascii(decode("line_bytes", feed.encoding)), feed.separator
    )
    return (
        headers.withColumn("names", names)
        .selectExpr(
            "file_name",
            "line_no AS header_line_no",
            f"IF({good}, names, NULL) AS {SUPPLIED}",
        )
        .selectExpr(
            "*",
            f"transform({declared}, name -> int(array_position({SUPPLIED}, name)) - 1) AS positions",
        )
    )


def _rejection_reason(table: TableSpec) -> Column:
    def any_field(condition: str, applies: Callable[[Field], object]) -> str:
        tests = [
            condition.format(name=f.name, limit=f.max_length)
            for f in table.fields
            if applies(f)
        ]
        return " OR ".join(tests) or "false"

    unreadable = "({name}_text IS NOT NULL AND {name} IS NULL)"
    return F.expr(f"""
        CASE WHEN is_header THEN IF({SUPPLIED} IS NULL, 'header', NULL)
             WHEN {SUPPLIED} IS NULL THEN NULL
             WHEN text IS NULL THEN 'encoding'
             WHEN cells IS NULL OR size(cells) <> size({SUPPLIED}) THEN 'shape'
             WHEN {any_field("{name}_text IS NULL", lambda f: f.required)} THEN 'missing'
             WHEN {any_field(unreadable, lambda f: f.type == DATE)} THEN 'date'
             WHEN {any_field(unreadable, lambda f: f.type not in (DATE, TEXT))} THEN 'number'
             WHEN {any_field("length({name}) > {limit}", lambda f: f.max_length)} THEN 'length'
        END
        """)


def _sql_array(names: list[str]) -> str:
    return f"CAST(array({', '.join(map(repr, names))}) AS array<string>)"
