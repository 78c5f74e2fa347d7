"""Infer column types from file contents to detect schema drift in feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    UTF_8,
    decode,
    parse_date,
    split_cells,
)
from daybook.operators.skew import join_lookup
from daybook.sources.deliveries import SourceFiles


def infer_columns(
    files: SourceFiles, separator: str = ";", encoding: str = UTF_8
) -> DataFrame:
    """Return one row per file and column, with the narrowest type that fits all of the column's values.

    The types are ``empty``, ``integer``, ``decimal``, ``date`` and ``text``. Lines that don't parse
    to the header's column count are skipped, as are files without a readable header.
    """
    cells = split_cells(decode("line_bytes", encoding), separator)
    not_empty = F.length("line_bytes") > 0
    headers_df = files.headers.filter(not_empty).select(
        "file_name", "line_no", cells.alias("names")
    )
    column_counts_df = headers_df.selectExpr(
        "file_name", "line_no AS header_line_no", "array_size(names) AS width"
    )

    # Keep the header row so that files without data lines are still profiled.
    cell = F.col("cell")
    profile_df = (
        join_lookup(
            files.lines.filter(not_empty),
            column_counts_df,
            ["file_name"],
            "inner",
            size=files.max_files,
        )
        .withColumns({"cells": cells, "is_data": F.expr("line_no > header_line_no")})
        .selectExpr(
            *files.file_columns,
            "is_data",
            "posexplode(IF(array_size(cells) = width, cells, NULL))",
        )
        .withColumn("cell", F.expr("IF(is_data, nullif(col, ''), NULL)"))
        .groupBy(*files.file_columns, "pos")
        .agg(
            F.when(F.count(cell) == 0, "empty")
            .when(F.every(cell.rlike(INTEGER_PATTERN)), "integer")
            .when(F.every(cell.rlike(DECIMAL_PATTERN)), "decimal")
            .when(F.count(parse_date(cell)) == F.count(cell), "date")
            .otherwise("text")
            .alias("inferred_type"),
            F.expr("count_if(is_data AND cell IS NULL) AS empty_cells"),
            F.expr("coalesce(max(length(cell)), 0) AS max_length"),
        )
    )
    column_names_df = headers_df.selectExpr(
        "file_name", "posexplode(names) AS (pos, name)"
    )
    return profile_df.join(column_names_df, ["file_name", "pos"]).selectExpr(
        *files.file_columns,
        "pos + 1 AS position",
        "lower(nullif(name, '')) AS column_name",
        "inferred_type",
        "empty_cells",
        "max_length",
    )
