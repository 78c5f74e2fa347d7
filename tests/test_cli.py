"""End-to-end CLI tests, from input files to the imported report."""

from pathlib import Path

import pytest

from daybook.catalog import get_all_queries
from daybook.cli import EXIT_FILES_REJECTED, main
from daybook.jobs import sql
from daybook.storage.warehouse import Warehouse
from tests import worked_example
from tests.building import write_files
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

pytestmark = [pytest.mark.usefixtures("spark"), pytest.mark.in_foreground]


def run(command: str, **options: object) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_month_end_matches_worked_example(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", worked_example.FILES)
    warehouse_dir = tmp_path / "warehouse"

    assert (
        run(
            "month-end",
            warehouse=warehouse_dir,
            input=input_dir,
            report_date="2018-02-01",
            output=tmp_path / "out",
        )
        == 0
    )
    assert (
        run(
            "sql",
            warehouse=warehouse_dir,
            statement="FROM dm.dm_f101_round_f_v2",
            save_to=tmp_path / "copy",
        )
        == 0
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "copy"))),
        worked_example.EXPECTED_REPORT,
    )

    assert run("close", warehouse=warehouse_dir, report_date="2018-02-01") == 0
    assert_same_rows(
        collect_rows(Warehouse(spark, warehouse_dir).sql("FROM dm.dm_f101_round_f")),
        worked_example.EXPECTED_REPORT,
    )


def test_individual_commands_on_adopted_tables_match_reference_report(
    spark, small_dir, tmp_path
):
    common_options = {"warehouse": tmp_path / "warehouse"}
    run("adopt", **common_options, data=small_dir)
    run("open-balances", **common_options, day="2017-12-31")
    run("replay", **common_options, data=small_dir, stream="turnover")
    run("turnover", **common_options, first="2018-01-09", last="2018-01-10")
    run("balances", **common_options, first="2018-01-01", last="2018-01-31")
    run("form101", **common_options, report_dates="2018-02-01")

    report_sql = "SELECT * FROM dm.dm_f101_round_f"
    assert_matches_sql(
        Warehouse(spark, common_options["warehouse"]).sql(report_sql),
        small_dir,
        sql.FORM101,
    )


def test_failed_stage_blocks_downstream_stages_and_is_listed_as_unfinished(
    tmp_path, capsys
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        run(
            "month-end",
            warehouse=warehouse_dir,
            input=tmp_path / "mistyped",
            report_date="2018-02-01",
            output=output_dir,
        )
    run("unfinished", warehouse=warehouse_dir)

    assert not output_dir.exists() and not (warehouse_dir / "dm").exists()
    assert "loading the detail layer" in capsys.readouterr().out


def test_rejected_file_sets_exit_code(tmp_path):
    # The header is intentionally invalid.
    input_dir = write_files(tmp_path / "inbox", {"md_account_d.csv": "no;such;columns"})
    assert (
        run(
            "load",
            warehouse=tmp_path / "warehouse",
            input=input_dir,
            table="md_account_d",
        )
        == EXIT_FILES_REJECTED
    )


def test_file_matching_no_feed_is_reported_and_sets_exit_code(tmp_path, capsys):
    input_dir = write_files(tmp_path / "inbox", {"accounts.xlsx": "made up"})
    assert (
        run("check-files", warehouse=tmp_path / "warehouse", input=input_dir)
        == EXIT_FILES_REJECTED
    )
    assert (
        run("append-postings", warehouse=tmp_path / "warehouse", input=input_dir)
        == EXIT_FILES_REJECTED
    )
    assert capsys.readouterr().out.count("accounts.xlsx") == 2


def test_prints_all_rows(warehouse, capsys):
    for i in range(150):
        warehouse.log.write(f"Start step {i}")
    run("unfinished", warehouse=warehouse.root)

    assert len(capsys.readouterr().out.splitlines()) == 1 + 150


def test_all_queries_are_listed_and_documented_with_descriptions(capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )

    assert (
        list(descriptions) == list(get_all_queries())
        and "None" not in descriptions.values()
    )
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert all(
        f"| `{name}` | {description} |" in docs_text
        for name, description in descriptions.items()
    )
