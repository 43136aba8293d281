"""DuckDB SQL for the CSV ingestion queries."""

from pyspark.sql.types import StructField

from careledger.queries.shared_sql import count_where, build_weekly_summary_sql
from careledger.schemas import (
    DATABASE_TABLES,
    DATE,
    FEED_SCHEMAS,
    TEXT,
    VARCHAR_LENGTHS,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM extract_lines WHERE line_text != '')"""


def _text_columns_sql(feed: str) -> str:
    """Build a subquery that parses a feed's data lines into strings and checks field counts against the header."""
    null_markers = "('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')"
    column_exprs = {
        name: f"l.fields[list_position(h.fields, '{name}')]"
        for name in FEED_SCHEMAS[feed].names
    }
    return f"""(
        SELECT l.feed, l.file_id, l.line_no, coalesce(len(l.fields) = len(h.fields), false) AS fits,
               {", ".join(f"if({expr} IN {null_markers}, NULL, {expr}) AS {name}" for name, expr in column_exprs.items())}
        FROM {_SPLIT_LINES} l LEFT JOIN {_SPLIT_LINES} h ON (h.feed, h.file_id, h.line_no) = (l.feed, l.file_id, 1)
        WHERE l.feed = '{feed}' AND l.line_no != 1)"""


def _field_violation_sql(field: StructField) -> str:
    name, data_type = field.name, field.dataType
    if data_type == TEXT:
        return f"if(length({name}) > {VARCHAR_LENGTHS[name]}, 'width', NULL)"
    if data_type == DATE:
        has_iso_format = (
            rf"regexp_full_match({name}, '\d\d\d\d-\d\d-\d\d') AND {name} >= '0001'"
        )
        return f"if({name} IS NULL OR ({has_iso_format} AND try_cast({name} AS DATE) IS NOT NULL), NULL, 'type')"
    exceeds_scale = f"length(rtrim(split_part({name}, '.', 2), '0')) > {getattr(data_type, 'scale', 0)}"
    return rf"""
        CASE WHEN {name} IS NULL THEN NULL WHEN NOT regexp_full_match({name}, '-?\d+(\.\d+)?') THEN 'type'
             WHEN {exceeds_scale} OR try_cast({name} AS {data_type.simpleString()}) IS NULL THEN 'range' END"""


def _line_outcome_sql(feed: str) -> str:
    violation_exprs = ", ".join(
        _field_violation_sql(field)
        for field in FEED_SCHEMAS[feed]
        if field.dataType != TEXT
    )
    return f"CASE WHEN NOT fits THEN 'malformed' WHEN coalesce({violation_exprs}) IS NULL THEN 'loaded' ELSE 'bad_value' END"


def _loaded_rows_sql(feed: str) -> str:
    cast_exprs = ", ".join(
        f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in FEED_SCHEMAS[feed]
    )
    return f"SELECT file_id, line_no, {cast_exprs} FROM (FROM {_text_columns_sql(feed)} WHERE {_line_outcome_sql(feed)} = 'loaded')"


READ_APPOINTMENT_CSV = _loaded_rows_sql("appointment_logs")

STREAM_CRM_CSV_INGEST = _loaded_rows_sql("crm_exports")

INGEST_CSV_EXTRACTS = f"""
WITH outcomes AS (
    {" UNION ALL ".join(f"SELECT feed, file_id, {_line_outcome_sql(feed)} AS outcome FROM {_text_columns_sql(feed)}" for feed in FEED_SCHEMAS)})
SELECT feed, file_id, count(outcome) AS data_lines, {count_where("outcome = 'loaded'")} AS loaded,
       {count_where("outcome = 'malformed'")} AS malformed, {count_where("outcome = 'bad_value'")} AS bad_value
FROM (SELECT DISTINCT feed, file_id FROM extract_lines WHERE feed IN {tuple(FEED_SCHEMAS)})
LEFT JOIN outcomes USING (feed, file_id) GROUP BY 1, 2"""


def _feed_violations_sql(feed: str) -> str:
    checks = (
        f"{{column_name: '{f.name}', raw_value: {f.name}, violation: {_field_violation_sql(f)}}}"
        for f in FEED_SCHEMAS[feed]
    )
    unnest_expr = f"unnest([{', '.join(checks)}], recursive := true)"
    return f"SELECT feed, file_id, line_no, {unnest_expr} FROM {_text_columns_sql(feed)} WHERE fits"


TYPE_VIOLATIONS = f"SELECT * FROM ({' UNION ALL '.join(map(_feed_violations_sql, DATABASE_TABLES))}) WHERE violation IS NOT NULL"

REPORTING_RUN_FROM_CSV = build_weekly_summary_sql(
    f"""(
    SELECT * FROM ({READ_APPOINTMENT_CSV})
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY file_id, line_no) = 1)"""
)
