"""CSV exports for downstream systems, in the same format that the loaders read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import TEXT, Field, TableSpec
from daybook.storage.paths import Location, SharedPath
from daybook.storage.scratch import create_scratch_dir

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
_VERBATIM = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, spec: TableSpec, directory: Location, single_file: bool = False
) -> None:
    """Export ``df`` to ``<table>.csv``, plus ``<table>.1.csv`` and so on if more files are needed.

    Each file has a header. File names are stable, so an export overwrites the previous one, and
    stale files are truncated to their header. Other files in the directory are left untouched,
    and the previous export stays intact until all rows are written. ``single_file`` writes
    everything in one task, which is suitable for reports but not for detail tables.
    """
    target_dir = SharedPath(df.sparkSession, directory)
    staging_dir = (
        create_scratch_dir(df.sparkSession, "export", within=target_dir) / "parts"
    )
    text_df = df.selectExpr(*map(_as_text, spec.fields))
    text_df = text_df.repartition(1) if single_file else text_df.hint("rebalance")
    text_df.write.csv(str(staging_dir), **_DIALECT, **_VERBATIM)

    part_names = staging_dir.names("part-*")
    target_names = [
        f"{spec.name}.{index}.csv" if index else f"{spec.name}.csv"
        for index in range(len(part_names))
    ]
    stale_names = sorted(
        set(target_dir.names(_export_file_glob(spec))) - set(target_names)
    )
    for name in stale_names:
        (staging_dir / name).publish_text(",".join(spec.columns) + "\n")
    for part, name in zip(
        part_names + stale_names, target_names + stale_names, strict=True
    ):
        (staging_dir / part).move_to(target_dir / name, replace=True)


def read_export(spark: SparkSession, spec: TableSpec, directory: Location) -> DataFrame:
    """Read an export with all columns as strings, as a downstream system would see it."""
    schema = ", ".join(f"{name} {TEXT}" for name in spec.columns)
    source_dir = SharedPath(spark, directory)
    paths = [
        (source_dir / name).escaped()
        for name in source_dir.names(_export_file_glob(spec))
    ]
    if not paths:
        raise FileNotFoundError(f"no export of {spec.name} in {source_dir}")
    return spark.read.csv(
        paths, schema, multiLine=True, enforceSchema=False, mode="FAILFAST", **_DIALECT
    )


def _export_file_glob(spec: TableSpec) -> str:
    return f"{spec.name}{{,.[0-9]*}}.csv"


def _as_text(field: Field) -> str:
    """Return SQL that formats a field as text. Decimals use fixed-point notation so zero isn't written as ``0E-8``."""
    if field.type.startswith("decimal"):
        return f"format_number({field.name}, '0.00000000') AS {field.name}"
    return f"CAST({field.name} AS {TEXT}) AS {field.name}"
