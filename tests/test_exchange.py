"""Tests for CSV export and import."""

from datetime import date
from decimal import Decimal

from daybook.jobs.exchange import export_form101, import_form101
from daybook.schemas import FORM101, POSTINGS
from daybook.sources.csv_export import export_csv, read_export
from tests.building import make_df, jan, write_files
from tests.comparing import assert_same_rows, collect_rows

EXTREME_AMOUNTS = (
    Decimal(0),
    None,
    Decimal("-0.00000001"),
    None,
    Decimal("999999999999999.99999999"),
)
REPORT_ROWS = [
    (jan(1), jan(31), "А", "001  ", " ", *EXTREME_AMOUNTS, *[None] * 19),
    (jan(2), date(2018, 2, 1), None, 'a,"b"', "П", *[None] * 24),
]
POSTING_ROWS = [(jan(1), -(2**63), 2**63 - 1, None, EXTREME_AMOUNTS[-1])] * 3 + [
    (jan(day), 1, 2, *EXTREME_AMOUNTS[:2]) for day in (2, 30)
]


def test_export_uses_fixed_point_notation_and_each_import_appends_rows_unchanged(
    spark, warehouse, tmp_path
):
    export_dir = write_files(tmp_path / "out", {"notes.txt": "not ours"})
    warehouse.table(FORM101).overwrite(make_df(spark, FORM101, REPORT_ROWS))
    export_form101(warehouse, export_dir, single_file=True)

    header, *lines = (
        (export_dir / "dm_f101_round_f.csv").read_text("utf-8").splitlines()
    )
    assert header.split(",") == FORM101.columns
    assert min(lines).startswith(
        "2018-01-01,2018-01-31,А,001  , ,0.00000000,,-0.00000001,,999999999999999.99999999,"
    )
    assert (export_dir / "notes.txt").exists()
    for import_count in (1, 2):
        assert_same_rows(
            collect_rows(import_form101(warehouse, export_dir).after),
            REPORT_ROWS * import_count,
        )


def test_export_can_be_edited_before_import(spark, warehouse, tmp_path):
    export_csv(make_df(spark, FORM101, REPORT_ROWS[:1]), FORM101, tmp_path / "out")
    csv_path = tmp_path / "out" / "dm_f101_round_f.csv"
    csv_path.write_bytes(csv_path.read_bytes().replace(b",0.00000000,", b",1.5,"))

    assert import_form101(
        warehouse, tmp_path / "out"
    ).after.first().balance_in_rub == Decimal("1.5")


def test_single_file_export_overwrites_multi_file_export(cramped, tmp_path):
    export_csv(make_df(cramped, FORM101, REPORT_ROWS * 20), FORM101, tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert read_export(cramped, FORM101, tmp_path).count() == 40

    export_csv(
        make_df(cramped, FORM101, REPORT_ROWS[:1]), FORM101, tmp_path, single_file=True
    )
    assert collect_rows(
        read_export(cramped, FORM101, tmp_path).select("ledger_account")
    ) == [("001  ",)]
