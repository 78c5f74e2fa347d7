"""Export and import Form 101 as CSV files."""

from __future__ import annotations

from daybook.jobs.intake import FileIngestion
from daybook.jobs.load import LoadResult, log_unclaimed
from daybook.schemas import FORM101, FORM101_COPY
from daybook.sources.csv_export import export_csv, read_export
from daybook.sources.deliveries import DirectorySource
from daybook.sources.feeds import FORM101_FEED
from daybook.storage.paths import Location
from daybook.storage.warehouse import Warehouse


def export_form101(
    warehouse: Warehouse, output_dir: Location, single_file: bool = False
) -> None:
    """Write every stored period to ``output_dir``, overwriting the previous export."""
    with warehouse.log.step(f"exporting {FORM101.name}"):
        export_csv(warehouse.table(FORM101).read(), FORM101, output_dir, single_file)


def import_form101(warehouse: Warehouse, input_dir: Location) -> LoadResult:
    """Append the valid report files in ``input_dir`` to the copy of the report table.

    The target table has no key, so reimporting a file duplicates its rows.
    """
    target = warehouse.table(FORM101_COPY)
    with warehouse.log.step(f"importing into {FORM101_COPY.name}"):
        target.create()
        before_df = target.read()
        source = DirectorySource(warehouse.spark, input_dir)
        ingestion = FileIngestion(warehouse, FORM101_FEED, target)
        validation = ingestion.check(source.files(FORM101_FEED))
        log_unclaimed(warehouse, source, [FORM101_FEED])
        target.append(validation.rows, ingestion.history.marks)
    return LoadResult(FORM101_COPY.name, validation, before_df, target.read())


def import_trusted_export(warehouse: Warehouse, input_dir: Location) -> None:
    """Atomically append the output of ``export_form101`` to the copy of the report table.

    Input text constraints are skipped, since the copy must match the report regardless of its contents.
    """
    target = warehouse.table(FORM101_COPY)
    with warehouse.log.step(f"importing into {FORM101_COPY.name}"):
        target.create()
        target.append(read_export(warehouse.spark, FORM101, input_dir))
