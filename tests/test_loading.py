"""Tests for loading files from a directory. All file content, valid and corrupt, is synthetic."""

import gzip
from decimal import Decimal

import pytest

from daybook.jobs import load
from daybook.jobs.withdraw import withdraw_files
from daybook.schemas import BALANCES, POSTINGS
from daybook.sources import feeds
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.deliveries import DirectorySource
from tests import worked_example
from tests.awkward import write_tables
from tests.building import make_df, jan, parse_rows, write_files
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stopped_before_commit

POSTING_HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;DEBET_AMOUNT\n"


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda files, session=spark: DirectorySource(
        session, write_files(tmp_path / "in [box]", files)
    )


def test_upsert_updates_only_columns_present_in_file(warehouse, deliver):
    source = deliver(
        {
            "ft_balance_f_9.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\r\n1.1.2018;1;10;5\r\n1.1.2018;2;10;6",
            "ft_balance_f_10.csv": '"Balance_Out";account_rk;on_date\n7;1;01.01.2018\n\n;2;1.1.2018\n8;3;2.1.2018',
        }
    )
    for _ in range(2):
        loaded_df = load.load(warehouse, source, feeds.BALANCE_FEED).after

    assert_same_rows(
        collect_rows(loaded_df),
        [(jan(1), 1, 10, 7), (jan(1), 2, 10, None), (jan(2), 3, None, 8)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, deliver):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    content = "".join(f"line {line_no}\n" for line_no in range(1, 1001))
    files = deliver({"ft_balance_f.csv": content}, session).files(feeds.BALANCE_FEED)
    # Change the split boundaries Spark would use, as happens when the number of executors changes.
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")

    assert files.lines.rdd.getNumPartitions() > 10
    assert sorted(collect_rows(files.lines.select("line_no", "line_bytes"))) == [
        (n, b"line %d" % n) for n in range(1, 1001)
    ]
    assert collect_rows(files.headers.select("file_name", "line_bytes")) == [
        ("ft_balance_f.csv", b"line 1")
    ]


def test_currency_feed_decodes_windows_1252_and_keeps_codes_as_strings(
    warehouse, deliver
):
    header = b"currency_rk;data_actual_date;currency_code;code_iso_char\n"
    source = deliver(
        {
            "md_currency_d_1.csv": header + b"1;2018-01-01;036;\x80\x98\xe9\n",
            "md_currency_d_2.csv": header
            + b"2;2018-01-01;840;USD\n3;2018-01-01;978;\x9d\n",
        }
    )
    result = load.load(warehouse, source, feeds.CURRENCY_FEED)

    assert collect_rows(result.after) == [(1, jan(1), None, "036", "€˜é")]
    file_log_df = (
        warehouse.table(load.FILE_LOG)
        .read()
        .select("file_id", "verdict", "first_bad_line", "reasons")
    )
    assert_same_rows(
        collect_rows(file_log_df),
        [(1, "accepted", None, None), (2, "refused", 3, "encoding")],
    )


def test_quarantine_preserves_raw_invalid_lines_and_is_idempotent(warehouse, deliver):
    reasons_by_line = {
        b"1-1-2018;1;2;\xff": "encoding",
        b'1-1-2018;1;2;"3': "shape",
        b"30-2-2018;;2;x": "missing",
        b"30-2-2018;1;2;x": "date",
        b"1-1-2018;1;2;1,5": "number",
    }
    source = deliver(
        {
            "ft_posting_f.csv": POSTING_HEADER.encode()
            + b"\n".join([*reasons_by_line, b"1-1-2018;1;2;3"])
        }
    )
    for _ in range(2):
        load.quarantine(warehouse, source, [feeds.POSTING_FEED])

    quarantine_df = warehouse.table(load.QUARANTINE).read().orderBy("line_no")
    assert collect_rows(quarantine_df.select("line_bytes", "reason")) == list(
        reasons_by_line.items()
    )
    assert not warehouse.table(POSTINGS).exists()


def test_posting_files_are_appended_exactly_once_despite_failure(warehouse, deliver):
    def append_and_get_amounts(files):
        loaded_df = load.append_new_files(
            warehouse, deliver(files), feeds.POSTING_FEED
        ).after
        return sorted(row.debet_amount for row in loaded_df.collect())

    first_batch = {
        "ft_posting_f_1.csv": POSTING_HEADER + "1-1-2018;1;2;1\n" * 2,
        "ft_posting_f_2.csv": "broken",
    }
    assert append_and_get_amounts(first_batch) == [1, 1]
    with stopped_before_commit(warehouse.table(POSTINGS)):
        append_and_get_amounts(
            {"ft_posting_f_2.csv": POSTING_HEADER + "2-1-2018;1;2;2.000000005"}
        )
    assert append_and_get_amounts({}) == [1, 1, Decimal("2.00000001")]


def test_resumed_load_skips_completed_tables(warehouse, deliver):
    source = deliver(worked_example.FILES)
    with stopped_before_commit(warehouse.table(BALANCES)):
        load.load_all(warehouse, source)
    assert warehouse.table(BALANCES).read().isEmpty()

    assert [
        result.table_name for result in load.load_all(warehouse, source, resume=True)
    ] == [BALANCES.name]
    for spec in (BALANCES, POSTINGS):
        assert_same_rows(
            collect_rows(warehouse.table(spec).read()),
            parse_rows(spec, worked_example.TABLES[spec]),
        )
    assert (
        warehouse.log.read().filter("log_info = 'Start loading ft_balance_f'").count()
        == 2
    )


def test_missing_directory_raises_instead_of_truncating_postings(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load.load(
            warehouse, DirectorySource(spark, tmp_path / "mistyped"), feeds.POSTING_FEED
        )


def test_zero_byte_file_is_rejected_with_original_file_name(warehouse, deliver):
    source = deliver({"ft_posting_f 7.csv": "", "ft_posting_f + 8.csv": POSTING_HEADER})
    validation_df = load.load(warehouse, source, feeds.POSTING_FEED).files.verdicts

    expected = [("ft_posting_f 7.csv", 7, "header"), ("ft_posting_f + 8.csv", 8, None)]
    assert_same_rows(
        collect_rows(validation_df.select("file_name", "file_id", "reasons")), expected
    )


def test_files_are_applied_in_natural_sort_order(warehouse, deliver):
    accounts_by_suffix = {
        "20180402_10": "123",
        "20180402_2": "1234",
        "20180403": "1",
        "20180402": "12345",
        "20180402_10_1": "12",
    }
    header = "on_date;account_rk;balance_out\n"
    files = {
        f"ft_balance_f_{suffix}.csv": header
        + "".join(f"1.1.2018;{account};{len(accounts)}\n" for account in accounts)
        for suffix, accounts in accounts_by_suffix.items()
    }
    loaded_df = load.load(warehouse, deliver(files), feeds.BALANCE_FEED).after

    assert sorted(collect_rows(loaded_df.select("account_rk", "balance_out"))) == [
        (n, n) for n in range(1, 6)
    ]


def test_report_file_id_is_parsed_from_trailing_number(deliver):
    expected_ids = {
        "5_17.csv": 17,
        "dm_f101_round_f.csv": 0,
        "dm_f101_round_f.2.csv": 2,
        "5_-3.csv": -3,
    }
    lines_df = (
        deliver(dict.fromkeys(expected_ids, "chapter")).files(feeds.FORM101_FEED).lines
    )
    assert dict(collect_rows(lines_df.select("file_name", "file_id"))) == expected_ids


def test_file_matching_ignores_case_accepts_gzip_and_logs_unmatched_files(
    warehouse, deliver
):
    content = POSTING_HEADER + "1-1-2018;1;2;3"
    files = {
        "ft_posting_f_1.csv.gz": gzip.compress(content.encode()),
        "FT_POSTING_F_2.CSV": content,
    }
    load.load_all(
        warehouse, deliver(files | {"postings_3.csv": content, "_SUCCESS": ""})
    )

    assert warehouse.ledger().postings.count() == 2
    status_by_file = dict(
        collect_rows(
            warehouse.table(load.FILE_LOG).read().select("file_name", "verdict")
        )
    )
    assert status_by_file == dict.fromkeys(files, "accepted") | {
        "postings_3.csv": "unclaimed"
    }


def test_bare_carriage_return_is_not_a_line_separator(warehouse, deliver):
    source = deliver(
        {"ft_posting_f.csv": POSTING_HEADER + "1-1-2018;1;2;3\r1-1-2018;1;2;4\n"}
    )
    validation_df = load.validate_delivery(warehouse, source, [feeds.POSTING_FEED])
    assert collect_rows(
        validation_df.select("verdict", "data_lines", "first_reason")
    ) == [("refused", 1, "shape")]


def test_restored_files_match_archived_content(spark, tmp_path):
    archived_lines = ["\ufeffheader", "inner\rreturn", "trailing\r", "", "\ufeffé"]
    write_tables(
        tmp_path,
        {
            "inbound_lines": [
                (1, n, "ft_posting_f", line) for n, line in enumerate(archived_lines, 1)
            ]
        },
    )
    restored_dir = ArchivedDelivery(spark, str(tmp_path)).restore([feeds.POSTING_FEED])

    lines_df = (
        DirectorySource(spark, restored_dir)
        .files(feeds.POSTING_FEED)
        .lines.orderBy("line_no")
    )
    assert [row.line_bytes.decode() for row in lines_df.collect()] == archived_lines


def test_withdrawals_roll_back_to_previous_values_across_loads(
    spark, warehouse, tmp_path
):
    def read_balances() -> list[tuple]:
        return sorted(collect_rows(warehouse.ledger().balances.drop("on_date")))

    warehouse.table(BALANCES).overwrite(make_df(spark, BALANCES, "2018-01-01;1;10;100"))
    files = {
        "ft_balance_f_7.csv": "on_date;account_rk;currency_rk;balance_out\n1.1.2018;1;20;7\n1.1.2018;2;20;7",
        "ft_balance_f_5.csv": "on_date;account_rk;balance_out\n1.1.2018;1;5\n2.1.2018;3;5",
        "ft_balance_f_3.csv": "on_date;account_rk;currency_rk\n1.1.2018;2;30",
    }
    for name, content in files.items():
        input_dir = write_files(tmp_path / name[:-4], {name: content})
        load.load(warehouse, DirectorySource(spark, input_dir), feeds.BALANCE_FEED)
    assert read_balances() == [(1, 20, 5), (2, 30, 7), (3, None, 5)]

    withdraw_files(warehouse, ["ft_balance_f_7.csv"])
    assert read_balances() == [(1, 10, 5), (2, 30, None), (3, None, 5)]
    withdraw_files(warehouse, ["ft_balance_f_5.csv"])
    assert read_balances() == [(1, 10, 100), (2, 30, None)]


def test_withdrawal_keeps_duplicates_from_other_files_and_is_idempotent(
    warehouse, deliver
):
    source = deliver(
        {
            f"ft_posting_f_{file_id}.csv": POSTING_HEADER + "1-1-2018;1;2;3"
            for file_id in (1, 2)
        }
    )
    load.append_new_files(warehouse, source, feeds.POSTING_FEED)
    with pytest.raises(LookupError, match="mistyped"):
        withdraw_files(warehouse, ["ft_posting_f_2.csv", "mistyped.csv"])
    states = []
    for _ in range(2):
        withdraw_files(warehouse, ["ft_posting_f_1.csv"])
        states.append(warehouse.ledger_state())

    assert (
        warehouse.ledger().postings.filter("received_at IS NOT NULL").count() == 1
        and states[0] == states[1]
    )
    assert (
        load.append_new_files(warehouse, source, feeds.POSTING_FEED).after.count() == 2
    )
