"""Validate a table against its spec, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import TableSpec


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per declared constraint, with the number of rows that violate it.

    ``rule`` is ``not_null``, ``max_length`` or ``unique``. When rows share a key, all but
    one count as violations.
    """
    checks = {
        ("not_null", f.name): f"count_if({f.name} IS NULL)"
        for f in spec.fields
        if f.required
    }
    checks |= {
        ("max_length", f.name): f"count_if(length({f.name}) > {f.max_length})"
        for f in spec.fields
        if f.max_length
    }
    if spec.key:
        checks["unique", ", ".join(spec.key)] = "count(*) - 1"

    counts_by_key = df.groupBy(*spec.key).agg(
        *(F.expr(f"{expr} AS n{i}") for i, expr in enumerate(checks.values()))
    )
    result_structs = ", ".join(
        f"struct('{rule}' AS rule, '{columns}' AS columns, coalesce(sum(n{i}), 0) AS rows_broken)"
        for i, (rule, columns) in enumerate(checks)
    )
    return counts_by_key.agg(F.expr(f"array({result_structs}) AS findings")).selectExpr(
        f"'{spec.name}' AS table_name", "inline(findings)"
    )
