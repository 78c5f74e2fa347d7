"""DuckDB SQL reference implementation of the file format, used to test the Spark readers.

The functions build subqueries shared with other ``sql`` modules. Each query constant defines the
expected result of the function of the same name in ``queries``.
"""

from __future__ import annotations

from daybook.functions.cells import WINDOWS_1252, DateFormat
from daybook.schemas import (
    ACCOUNTS,
    CURRENCIES,
    DATE,
    FORM101,
    INT,
    LONG,
    POSTINGS,
    TEXT,
    Field,
    TableSpec,
)
from daybook.sources.archive import INBOUND_FEEDS
from daybook.sources.feeds import CURRENCY_FEED, POSTING_FEED, FORM101_FEED, Feed

_DATE_FORMATS = {
    DateFormat.ISO: (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    DateFormat.DAY_FIRST: (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    DateFormat.DOTTED: (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
}
_INTEGER, _DECIMAL = r"-?\d+", r"-?\d+(\.\d+)?"


def columns(spec: TableSpec) -> str:
    return ", ".join(spec.columns)


def _text_lines_sql(feed: Feed) -> str:
    if feed == FORM101_FEED:
        return "SELECT file_id, line_no, branch_id AS sender, line_text AS text FROM report_lines"
    table, text = "inbound_lines", "line_text"
    if feed not in INBOUND_FEEDS:
        table = "reference_lines"
        text = "try(decode(line_bytes))"
    if feed.encoding == WINDOWS_1252:
        non_ascii = bytes(range(128, 256)).decode(WINDOWS_1252, errors="replace")
        char = f"CASE WHEN b < '80' THEN chr(('0x' || b)::INT) ELSE '{non_ascii}'[('0x' || b)::INT - 127] END"
        text = f"array_to_string([{char} FOR b IN regexp_extract_all(hex(line_bytes), '..')], '')"
        text = f"CASE WHEN NOT contains({text}, chr(65533)) THEN {text} END"
    return f"SELECT file_id, line_no, table_name AS sender, {text} AS text FROM {table} WHERE sender = '{feed.name}'"


def _split(lines_sql: str, separator: str) -> str:
    """Build a subquery that splits each line into ``cells`` and adds its file's lowercased header ``names``."""
    cell_regex = rf'("(?:[^"\r\n]|"")*"|[^"{separator}\r\n]*){separator}'
    terminated = f"text || '{separator}'"
    unquoted = """nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')"""
    return f"""(
        SELECT *, line_no = min(line_no) OVER file AS is_header, first(text) OVER file AS header,
               [lower(name) FOR name IN first(cells) OVER file] AS names
        FROM (SELECT *, CASE WHEN regexp_full_match({terminated}, '({cell_regex})+')
                             THEN [{unquoted} FOR c IN regexp_extract_all({terminated}, '{cell_regex}', 1)] END AS cells
              FROM ({lines_sql}))
        WINDOW file AS (PARTITION BY file_id, sender ORDER BY line_no)
        QUALIFY is_header OR text IS DISTINCT FROM '')"""


def _parse_date_sql(cell: str, date_format: DateFormat) -> str:
    regex, strptime_format = _DATE_FORMATS[date_format]
    is_valid = f"regexp_full_match({cell}, '{regex}') AND NOT contains({cell}, '0000')"
    return (
        f"CASE WHEN {is_valid} THEN try_strptime({cell}, '{strptime_format}')::DATE END"
    )


def _cast_field_sql(field: Field, feed: Feed) -> str:
    cell = f"raw_{field.name}"
    if field.type in (TEXT, DATE):
        return cell if field.type == TEXT else _parse_date_sql(cell, feed.dates)
    regex = _INTEGER if field.type in (INT, LONG) else _DECIMAL
    return f"CASE WHEN regexp_full_match({cell}, '{regex}') THEN try_cast({cell} AS {field.type}) END"


def checked(feed: Feed) -> str:
    """Build a subquery of all header and data lines with typed columns and a rejection ``reason``, if any."""
    fields = feed.table.fields

    def any_of(conditions) -> str:
        return " OR ".join(conditions) or "false"

    def cast_failed(types) -> str:
        return any_of(
            f"(raw_{f.name} IS NOT NULL AND {f.name} IS NULL)"
            for f in fields
            if f.type in types
        )

    required = [f.name for f in fields if f.required]
    return f"""(
        SELECT *, CASE WHEN NOT header_is_good THEN CASE WHEN is_header THEN 'header' END
                       WHEN is_header THEN NULL
                       WHEN text IS NULL THEN 'encoding'
                       WHEN len(cells) IS DISTINCT FROM len(names) THEN 'shape'
                       WHEN {any_of(f"raw_{name} IS NULL" for name in required)} THEN 'missing'
                       WHEN {cast_failed({DATE})} THEN 'date'
                       WHEN {cast_failed({f.type for f in fields} - {DATE, TEXT})} THEN 'number'
                       WHEN {any_of(f"length({f.name}) > {f.max_length}" for f in fields if f.max_length)} THEN 'length'
                  END AS reason
        FROM (SELECT *, {", ".join(f"{_cast_field_sql(f, feed)} AS {f.name}" for f in fields)},
                     coalesce(list_unique(names) = len(names) AND list_has_all({feed.table.columns}, names)
                              AND list_has_all(names, {required}::VARCHAR[]), false) AS header_is_good
              FROM (SELECT *, {", ".join(f"cells[list_position(names, '{f.name}')] AS raw_{f.name}" for f in fields)}
                    FROM {_split(_text_lines_sql(feed), feed.separator)})))"""


def accepted(feed: Feed) -> str:
    """Build a subquery of the header and data lines from files with no invalid lines."""
    return f"(SELECT * FROM {checked(feed)} QUALIFY count(reason) OVER (PARTITION BY file_id, sender) = 0)"


def valid_rows_sql(feed: Feed, predicate: str = "true") -> str:
    return f"(SELECT * FROM {accepted(feed)} WHERE NOT is_header AND {predicate})"


def loaded_table_sql(feed: Feed, predicate: str = "true") -> str:
    """Build a subquery of the feed's target table after loading the rows that match ``predicate``."""
    spec = feed.table
    if not spec.key:
        return f"(SELECT {columns(spec)} FROM {valid_rows_sql(feed, predicate)})"
    last_supplied = "last({0} ORDER BY file_id NULLS FIRST, line_no) FILTER (list_contains(names, '{0}')) AS {0}"
    return f"""(
        SELECT {", ".join(name if name in spec.key else last_supplied.format(name) for name in spec.columns)}
        FROM (SELECT *, {spec.columns} AS names FROM {spec.name} UNION ALL BY NAME FROM {valid_rows_sql(feed, predicate)})
        GROUP BY {", ".join(spec.key)})"""


POSTING_HISTORY = f"(SELECT {columns(POSTINGS)} FROM ft_posting_f UNION ALL FROM {loaded_table_sql(POSTING_FEED)})"

CSV_SCAN_SEMICOLON = (
    f"SELECT file_id, line_no, {columns(POSTINGS)} FROM {valid_rows_sql(POSTING_FEED)}"
)

CSV_SCAN_CP1252 = f"SELECT file_id, line_no, {columns(CURRENCIES)} FROM {valid_rows_sql(CURRENCY_FEED)}"

CSV_SCAN_COMMA = f"SELECT sender AS branch_id, file_id, line_no, {columns(FORM101)} FROM {valid_rows_sql(FORM101_FEED)}"

CSV_INFER_SCHEMA = f"""
    SELECT sender AS table_name, file_id, position::INT AS position, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '{_INTEGER}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '{_DECIMAL}')) THEN 'decimal'
                WHEN count({_parse_date_sql("cell", DateFormat.ISO)}) = count(cell) THEN 'date'
                ELSE 'text' END AS inferred_type,
           count(*) - 1 - count(cell) AS empty_cells, coalesce(max(length(cell)), 0)::INT AS max_length
    FROM (SELECT sender, file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name,
                 unnest(CASE WHEN NOT is_header THEN cells END) AS cell
          FROM {_split("SELECT file_id, line_no, table_name AS sender, line_text AS text FROM inbound_lines", ";")}
          WHERE header <> '' AND len(cells) = len(names))
    GROUP BY ALL"""

NORMALIZE_HEADERS = " UNION ALL ".join(
    f"""SELECT sender || '_' || file_id || '.csv' AS file_name, generate_subscripts(names, 1)::INT AS position,
               unnest(names) AS column_name
        FROM {checked(feed)} WHERE is_header AND header_is_good"""
    for feed in INBOUND_FEEDS
)

PARSE_DATES = " UNION ALL ".join(
    f"""SELECT sender AS table_name, {feed.table.columns[0]} AS on_date, count(*) AS line_count
        FROM {checked(feed)} WHERE header_is_good AND NOT is_header AND reason IS NULL GROUP BY ALL"""
    for feed in INBOUND_FEEDS
)

CSV_EXPORT = f"""
    SELECT {", ".join(f"nullif({name}::VARCHAR, '') AS {name}" for name in ACCOUNTS.columns)} FROM md_account_d"""

DATABASE_ROUNDTRIP = f"SELECT {columns(POSTINGS)} FROM ft_posting_f"

JDBC_ROUNDTRIP = "SELECT * FROM md_account_d"
