"""Data quality checks on the raw extracts: key, length and type violations, stale derived values, and column profiles."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    TimestampType,
)

from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import age_at, lead_time
from careledger.functions.numbers import followup_ratio
from careledger.functions.parsing import is_plain_decimal, parse_value
from careledger.functions.text import has_surrounding_whitespace, strip_text
from careledger.operators.joins import (
    duplicate_salt_column,
    skew_join,
    split_by_hot_keys,
)
from careledger.operators.unions import union_tables, union_with_label
from careledger.schemas import DATE, TEXT, VARCHAR_LENGTHS, merge_feed_schemas

OUTCOME_LOADED = "loaded"
# Each task keeps all the keys it aggregates in memory, at about 100 bytes per key.
ROWS_PER_TASK = 400_000


def find_key_violations(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return null or duplicate keys with their ``violation`` type and ``row_count``.

    The task count scales with the table so that task size stays bounded. ``rows_per_task`` does not affect the result.
    """
    violation = F.when(~all_not_null(*keys), "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    splits = _split_into_bounded_partitions(df.select(*keys), rows_per_task)
    key_counts = union_tables(
        split_df.groupBy(*keys).agg(F.count("*").alias("row_count"))
        for split_df in splits
    )
    return key_counts.select(*keys, violation.alias("violation"), "row_count").filter(
        all_not_null("violation")
    )


def _split_into_bounded_partitions(
    keys_df: DataFrame, rows_per_task: int
) -> list[DataFrame]:
    """Split the rows into DataFrames with disjoint keys and at most roughly ``rows_per_task`` keys per task.

    Hot keys are few, so they are counted without repartitioning. Map-side aggregation would save little for the rest.
    """
    num_partitions = ceil(keys_df.count() / rows_per_task)
    if num_partitions <= 1:
        return [keys_df]
    hot_df, cold_df = split_by_hot_keys(
        keys_df.withColumn("_copy", duplicate_salt_column(keys_df)),
        keys_df.columns,
        spread_by=["_copy"],
    )
    return [hot_df, cold_df.drop("_copy").repartition(num_partitions, *keys_df.columns)]


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null string ``key`` has no match in the parent.

    ``fixable`` is true if the key would match after trimming and upper-casing both sides. Only distinct keys are
    compared, and only the unmatched ones are joined back to the child rows.
    """
    parent_keys = parent.select(key).distinct()
    unmatched_keys = (
        child.filter(all_not_null(key))
        .select(key)
        .distinct()
        .join(parent_keys, key, "left_anti")
    )
    normalized_key = F.upper(strip_text(key)).alias("tidied")
    normalized_parent_keys = parent_keys.select(
        normalized_key, F.lit(True).alias("found")
    ).distinct()
    orphan_keys = unmatched_keys.select(key, normalized_key).join(
        normalized_parent_keys, "tidied", "left"
    )
    orphan_keys = orphan_keys.select(key, all_not_null("found").alias("fixable"))
    return skew_join(
        child, orphan_keys, [key], "inner", spread_by=child.columns
    ).select(*child.columns, "fixable")


def add_constraint_outcome(
    df: DataFrame,
    primary_key: str | None = None,
    foreign_key: str | None = None,
    parent: DataFrame | None = None,
) -> DataFrame:
    """Add the ``outcome`` of loading each row into a table with VARCHAR length limits and the given key constraints.

    The first matching outcome applies: ``too_long``, ``null_key``, ``orphan`` (a non-null ``foreign_key`` missing from
    ``parent``), ``duplicate_key``, ``loaded``. Among valid rows with the same key, the lowest ``row_no`` is loaded.
    """
    too_long_sql = " OR ".join(
        f"length({name}) > {VARCHAR_LENGTHS[name]}"
        for name in df.columns
        if name in VARCHAR_LENGTHS
    )
    if not primary_key:
        return df.selectExpr(
            "*", f"IF({too_long_sql}, 'too_long', '{OUTCOME_LOADED}') AS outcome"
        )
    row_violation_sql = f"CASE WHEN {too_long_sql} THEN 'too_long' WHEN {primary_key} IS NULL THEN 'null_key' END"

    # Check constraints on the key columns alone, so the wide rows are joined only once, on their unique row number.
    keys_df = df.filter(f"{row_violation_sql} IS NULL").selectExpr(
        "row_no", primary_key, f"string({foreign_key or 'NULL'}) AS ref"
    )
    is_orphan_sql = "false"
    if foreign_key:
        parent_keys = parent.selectExpr(f"{foreign_key} AS ref", "true AS has_parent")
        keys_df = skew_join(keys_df, parent_keys, ["ref"], "left", spread_by=["row_no"])
        is_orphan_sql = "ref IS NOT NULL AND has_parent IS NULL"
    key_outcomes = (
        keys_df.groupBy(
            primary_key, F.expr(f"IF({is_orphan_sql}, row_no, NULL) AS orphan_row")
        )
        .agg(F.min("row_no").alias("row_no"))
        .selectExpr(
            "row_no", f"IF(orphan_row IS NULL, '{OUTCOME_LOADED}', 'orphan') AS verdict"
        )
    )
    outcome_sql = f"coalesce({row_violation_sql}, verdict, 'duplicate_key') AS outcome"
    return df.join(key_outcomes, "row_no", "left").selectExpr(*df.columns, outcome_sql)


def _classify_violation(field: StructField) -> Column:
    if field.dataType == TEXT:
        return F.expr(
            f"IF(length({field.name}) > {VARCHAR_LENGTHS[field.name]}, 'width', NULL)"
        )
    parse_failed = (
        all_not_null(field.name)
        & parse_value(field.name, field.dataType, strict=False).isNull()
    )
    if field.dataType == DATE:
        return F.when(parse_failed, "type")
    return F.when(
        parse_failed, F.when(is_plain_decimal(field.name), "range").otherwise("type")
    )


def find_type_violations(raw_df: DataFrame, *tables: str) -> DataFrame:
    """Return one row per value that violates its column's declared ``type``, text ``width`` or numeric ``range``.

    ``raw_df`` holds the columns of the database ``tables`` as unparsed strings. Its other columns are passed through
    for lineage.
    """
    schema = merge_feed_schemas(tables)
    lineage_columns = [name for name in raw_df.columns if name not in schema.names]
    checks = (
        F.struct(
            alias_columns(
                column_name=F.lit(field.name),
                raw_value=field.name,
                violation=_classify_violation(field),
            )
        )
        for field in schema
    )
    return raw_df.select(
        *lineage_columns,
        F.inline(
            F.filter(F.array(*checks), lambda check: F.isnotnull(check["violation"]))
        ),
    )


def _find_stale_values(
    df: DataFrame, column: str, expected: Column, id_col: str, date_col: str
) -> DataFrame:
    audit_columns = alias_columns(
        column_name=F.lit(column),
        record_id=id_col,
        record_date=date_col,
        stored_value=F.col(column).cast("decimal(14,4)"),
        expected_value=expected.cast("decimal(14,4)"),
    )
    return df.select(audit_columns).filter(
        "expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value"
    )


def audit_derived_values(
    patients: DataFrame, appointments: DataFrame, staff: DataFrame, as_of: date
) -> DataFrame:
    """Return rows whose stored age, lead time or follow-up rate differs from the value recomputed from base columns."""
    expected_lead_days = lead_time("appointment_date", "booking_date")
    expected_followup_rate = followup_ratio("followups_completed", "followups_due")
    audits = {
        "patient_records": _find_stale_values(
            patients, "age", age_at("dob", as_of), "patient_id", "dob"
        ),
        "appointment_logs": _find_stale_values(
            appointments,
            "lead_days",
            expected_lead_days,
            "appointment_id",
            "appointment_date",
        ),
        "staff_performance": _find_stale_values(
            staff, "followup_rate", expected_followup_rate, "staff_id", "week_start"
        ),
    }
    return union_with_label(audits, "table_name")


def _encode_value_sql(field: StructField) -> str:
    """Return SQL encoding a value as ``text, number``. Numbers, dates and times are far cheaper to group as integers."""
    quoted_name = f"`{field.name}`"
    match field.dataType:
        case IntegerType() | LongType():
            number_sql = quoted_name
        case DateType():
            number_sql = f"unix_date({quoted_name})"
        case TimestampType():
            number_sql = f"unix_micros({quoted_name})"
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            number_sql = f"{quoted_name} * {10**scale}"
        case _:
            return f"string({quoted_name}), bigint(NULL)"
    return f"string(NULL), bigint({number_sql})"


def _profile_table(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    stack_args = ", ".join(
        f"{index}, {_encode_value_sql(field)}" for index, field in enumerate(fields)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (place, text, number)"
    )
    # Add a zero count for every column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS count"
    )
    not_null_sql = "coalesce(length(text), number) IS NOT NULL"
    column_stats = (
        unpivoted_df.groupBy("place", "text", "number")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(IF({not_null_sql}, 0, count)) AS null_count"),
            F.expr(f"count_if({not_null_sql}) AS distinct_count"),
            F.expr(f"max(IF({not_null_sql}, count, 0)) AS top_count"),
            F.expr("max(length(text)) AS max_length"),
            F.sum(
                F.when(has_surrounding_whitespace("text"), F.col("count")).otherwise(0)
            ).alias("padded_count"),
        )
    )
    is_text = F.get(F.lit([field.dataType == TEXT for field in fields]), "place")
    return (
        column_stats.select(F.get(F.lit(df.columns), "place").alias("column_name"), "*")
        .withColumn("padded_count", F.when(is_text, F.col("padded_count")))
        .drop("place")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct, top-value and padding counts and max length per column, in one scan per table."""
    return union_with_label(
        {name: _profile_table(df) for name, df in tables.items()}, "table_name"
    )
