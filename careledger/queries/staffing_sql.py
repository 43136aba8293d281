"""DuckDB SQL equivalents of the staffing queries."""

from careledger.queries.shared_sql import divide_half_even, monday, month

STAFF_WEEK_SPINE = f"""
WITH spine AS (
    SELECT staff_id, unnest(generate_series(DATE '2023-06-05', DATE '2024-12-30', INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT DISTINCT staff_id FROM staff_performance WHERE staff_id IS NOT NULL))
SELECT s.staff_id, s.week_start, count(r.staff_id) AS reported_rows,
       sum(appointments_handled)::BIGINT AS appointments_handled
FROM spine s LEFT JOIN staff_performance r ON r.staff_id = s.staff_id AND {monday("r.week_start")} = s.week_start
GROUP BY 1, 2"""

STAFF_SLA_BREACH_SPELLS = f"""
WITH red AS (
    SELECT staff_id, {monday("week_start")} AS week, min(sla_met_rate) AS rate, sum(escalations) AS raised
    FROM staff_performance WHERE staff_id IS NOT NULL AND week_start IS NOT NULL AND sla_met_rate IS NOT NULL
    GROUP BY 1, 2 HAVING sum(sla_met_rate) < 0.80 * count(*)),
starts AS (
    SELECT staff_id, week FROM red r
    WHERE NOT EXISTS (FROM red e WHERE (e.staff_id, e.week) = (r.staff_id, r.week - 7)))
SELECT r.staff_id, s.week AS first_week, max(r.week) AS last_week, count(*)::INT AS week_count,
       min(rate) AS lowest_rate, coalesce(sum(raised), 0)::BIGINT AS escalations
FROM red r ASOF JOIN starts s ON r.staff_id = s.staff_id AND r.week >= s.week GROUP BY 1, 2"""

STAFF_MONTHLY_RANKS = f"""
WITH scores AS (
    SELECT {month("week_start")} AS month_start, role, staff_id, sum(appointments_handled)::BIGINT AS handled,
           {divide_half_even("100 * sum(sla_met_rate * appointments_handled)", "handled", 1)} AS sla_pct
    FROM staff_performance
    WHERE staff_id IS NOT NULL AND role IS NOT NULL AND week_start IS NOT NULL AND sla_met_rate IS NOT NULL
      AND appointments_handled > 0
    GROUP BY 1, 2, 3),
ranks AS (SELECT *, (rank() OVER (PARTITION BY month_start, role ORDER BY sla_pct DESC))::INT AS role_rank FROM scores)
SELECT r.*, p.role_rank - r.role_rank AS places_gained
FROM ranks r LEFT JOIN ranks p
    ON p.role = r.role AND p.staff_id = r.staff_id AND p.month_start = r.month_start - INTERVAL 1 MONTH"""
