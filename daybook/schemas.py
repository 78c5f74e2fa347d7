"""Table schemas: columns, constraints, keys and partitioning.

Table and column names follow the bank's source system, including the spellings
``debet`` and ``cource``, because source file columns are mapped to them by name.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

DATE = "date"
TIME = "timestamp_ntz"
INT = "int"
LONG = "bigint"
TEXT = "string"
BYTES = "binary"
MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"


@dataclass(frozen=True)
class Field:
    """A column definition with the constraints that input values must satisfy."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. Partition columns are dates, and files are sorted to enable data skipping."""

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        """Deserialize a spec from the output of ``dataclasses.asdict``."""
        fields = tuple(Field(**field) for field in data["fields"])
        layout = (
            tuple(data.get(name, ())) for name in ("key", "partition_by", "sort_by")
        )
        return cls(data["namespace"], data["name"], fields, *layout)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def like(self, name: str, *extra_fields: Field, **overrides) -> TableSpec:
        """Return a copy of this spec with a new name, ``extra_fields`` appended and ``overrides`` applied."""
        return replace(self, name=name, fields=self.fields + extra_fields, **overrides)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this schema, matching names case-insensitively and filling missing columns with null."""
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type})"
                f" AS {field.name}"
                for field in self.fields
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(1).limit(0))


POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", LONG, required=True),
        Field("debet_account_rk", LONG, required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    partition_by=("oper_date",),
)

# Postings with their arrival timestamp, which is not present in the source files.
RECEIVED_POSTINGS = POSTINGS.like(
    POSTINGS.name, Field("received_at", TIME, required=True)
)

# Storage schema for loaded postings. Postings imported from an existing table have no source file.
STORED_POSTINGS = RECEIVED_POSTINGS.like(
    POSTINGS.name, Field("file_id", LONG), Field("file_name", TEXT)
)

BALANCES = TableSpec(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", LONG, required=True),
        Field("currency_rk", LONG),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", LONG, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", LONG, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", LONG, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, max_length=3),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", LONG, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", LONG, required=True),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", LONG, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", TEXT, max_length=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", TEXT, max_length=1),
        Field("min_term_measure", TEXT, max_length=1),
        Field("max_term", TEXT, max_length=1),
        Field("max_term_measure", TEXT, max_length=1),
        Field("ledger_acc_full_name_translit", TEXT, max_length=1),
        Field("is_revaluation", TEXT, max_length=1),
        Field("is_correct", TEXT, max_length=1),
    ),
    key=("ledger1_account", "start_date"),
)

DETAIL_TABLES = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, CHART)

# The column whose sum serves as a detail table's control total.
CONTROL_COLUMNS = {
    POSTINGS: "debet_amount",
    BALANCES: "balance_out",
    RATES: "reduced_cource",
}

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE),
        Field("account_rk", LONG),
        *(Field(name, MONEY) for name in TURNOVER_AMOUNTS),
    ),
    partition_by=("on_date",),
)

BALANCE_AMOUNTS = ("balance_out", "balance_out_rub")

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE),
        Field("account_rk", LONG),
        *(Field(name, MONEY) for name in BALANCE_AMOUNTS),
    ),
    partition_by=("on_date",),
)

# Form 101 reports each figure for rouble accounts, for foreign-currency accounts and in total.
FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
CURRENCY_CLASSES = ("rub", "val", "total")
MEASURES = tuple(
    f"{figure}_{currency_class}"
    for figure in FIGURES
    for currency_class in CURRENCY_CLASSES
)
TOTALS = tuple(f"{figure}_total" for figure in FIGURES)
REPORT_ROW_KEY = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")

FORM101 = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("chapter", TEXT, max_length=1),
        Field("ledger_account", TEXT, max_length=5),
        Field("characteristic", TEXT, max_length=1),
        *(
            Field(name, MONEY)
            for measure in MEASURES
            for name in (measure, f"r_{measure}")
        ),
    ),
    partition_by=("from_date", "to_date"),
)

MARTS = (TURNOVER_MART, BALANCE_MART, FORM101)

FORM101_COPY = FORM101.like("dm_f101_round_f_v2", partition_by=())
