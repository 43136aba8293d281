"""Shared DuckDB SQL fragments. The raw tables must be registered as views and the time zone set to UTC."""

AS_OF = "DATE '2024-12-31'"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def tidied(expr: str) -> str:
    """Return SQL that trims a string and title-cases each sequence of letters."""
    tokens = rf"regexp_extract_all({strip_whitespace(expr)}, '\p{{L}}+|\P{{L}}+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"(CASE WHEN {expr} IS NOT NULL THEN coalesce({title_cased}, '') END)"


def _round_quotient(
    numerator: str, denominator: str, digits: int, tie_break_template: str
) -> str:
    dividend = f"abs((({numerator}) * 10000)::HUGEINT * {10**digits})"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 10000)"
    quotient = f"({dividend} // {divisor})"
    increment = f"(2 * ({dividend} % {divisor}) + {tie_break_template.format(whole=quotient)} > {divisor})::INT"
    scaled_result = f"sign({numerator}) * ({quotient} + {increment})"
    return (
        f"(({scaled_result})::DOUBLE / {10**digits})"
        if digits
        else f"({scaled_result})::BIGINT"
    )


def divide_half_even(numerator: str, denominator: str = "1", digits: int = 0) -> str:
    """Return SQL that divides using integer arithmetic, rounding ties to even."""
    return _round_quotient(numerator, denominator, digits, "{whole} % 2")


def divide_half_up(numerator: str, denominator: str = "1", digits: int = 0) -> str:
    """Return SQL that divides using integer arithmetic, rounding ties away from zero."""
    return _round_quotient(numerator, denominator, digits, "1")


def monday(date_expr: str) -> str:
    """Return SQL that truncates a date to the start of its week (Monday)."""
    return f"date_trunc('week', {date_expr})::DATE"


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the start of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def money(amount: str, condition: str = "true") -> str:
    """Return a SQL aggregate that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(18, 2)"


def latest(table: str, order_by: str, condition: str = "true") -> str:
    """Return a subquery selecting the latest row per non-null appointment ID, ranked by ``order_by`` descending."""
    order_by_desc = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(", ")
    )
    return f"""(
        SELECT * FROM {table} WHERE appointment_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY {order_by_desc}) = 1)"""


COMPLETED = "status = 'Completed'"
NO_SHOW = "status = 'No-Show'"
FOLLOWUP_DUE = f"{COMPLETED} AND follow_up_needed = 'Yes'"
FOLLOWUP_GAP = f"{FOLLOWUP_DUE} AND reminder_sent = 'No'"
WEEK_LABEL = (
    f"{monday('appointment_date')} || '/' || ({monday('appointment_date')} + 6)"
)
PATIENT_NAME = "first_name || ' ' || last_name"

DEDUPLICATED_APPOINTMENTS = """(
    SELECT * EXCLUDE (row_no) FROM appointment_logs
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY row_no) = 1)"""

_PATIENT_TEXT_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "insurance",
    "preferred_channel",
    "active",
)
NORMALIZED_PATIENTS = f"""(
    SELECT * REPLACE ({", ".join(f"{tidied(column)} AS {column}" for column in _PATIENT_TEXT_COLUMNS)}) FROM patient_records)"""

CLEANED_PATIENTS = f"""(
    SELECT * EXCLUDE (row_no) REPLACE (CASE WHEN age < 0 THEN 0 WHEN age > 110 THEN 110 ELSE age END AS age)
    FROM {NORMALIZED_PATIENTS} QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_no) = 1)"""

DISCREPANCY_FLAGS = """
    c.status IS NULL AS status_missing,
    c.status IS NOT NULL AND c.status IS DISTINCT FROM o.status AS status_mismatch,
    coalesce(abs(c.revenue - o.revenue) > 1, false) AS revenue_discrepancy"""

UNNEST_ISSUE_TYPES = """unnest(list_filter([
    CASE WHEN status_missing THEN 'Missing status in CRM' END,
    CASE WHEN status_mismatch THEN 'Status mismatch' END,
    CASE WHEN revenue_discrepancy THEN 'Revenue discrepancy' END], lambda issue: issue IS NOT NULL))"""

OPS_CRM_PAIRS = f"""(
    SELECT o.*, c.status AS crm_status, c.revenue AS crm_revenue,
           (c.revenue - o.revenue)::DECIMAL(9, 2) AS revenue_diff, {DISCREPANCY_FLAGS}
    FROM operational_logs o LEFT JOIN crm_exports c ON o.appointment_id IS NOT DISTINCT FROM c.appointment_id)"""


def build_weekly_summary_sql(appointments_table: str) -> str:
    """Return the weekly summary query for a table with one row per appointment."""
    total_lead_days = "sum(CASE WHEN lead_days < 0 THEN 0 ELSE lead_days END)"
    return f"""
        SELECT year(appointment_date)::INT AS year, {WEEK_LABEL} AS week, count(appointment_id) AS total_appts,
               {count_where(COMPLETED)} AS completed, {count_where(NO_SHOW)} AS no_shows,
               {divide_half_even(money("consultation_fee", COMPLETED))} AS revenue_aed,
               {divide_half_even(total_lead_days, "count(lead_days)", 1)} AS avg_lead_days,
               {divide_half_even("100 * no_shows", "total_appts", 1)} AS no_show_rate,
               {divide_half_even("100 * completed", "total_appts", 1)} AS completion_rate
        FROM {appointments_table} WHERE appointment_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
