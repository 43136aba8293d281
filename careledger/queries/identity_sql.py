"""DuckDB SQL for the rule-based entity resolution queries."""

from careledger.queries.shared_sql import (
    DEDUPLICATED_APPOINTMENTS,
    NO_SHOW,
    PATIENT_NAME,
    CLEANED_PATIENTS,
    NORMALIZED_PATIENTS,
    tidied,
)
from careledger.schemas import FEED_SCHEMAS

_HAS_COMPLETE_IDENTITY = (
    "patient_id != '' AND first_name != '' AND last_name != '' AND dob IS NOT NULL"
)

# DuckDB's levenshtein counts bytes, so check for a single edit explicitly on Unicode code points.
NEAR_DUPLICATE_PATIENTS = f"""
WITH people AS (SELECT patient_id, dob, lower({PATIENT_NAME}) AS name FROM {CLEANED_PATIENTS} WHERE {_HAS_COMPLETE_IDENTITY}),
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.dob, a.name AS x, b.name AS y
    FROM people a JOIN people b ON a.dob = b.dob AND a.patient_id < b.patient_id
    WHERE abs(length(a.name) - length(b.name)) <= 1)
SELECT patient_id_a, patient_id_b, dob, (x != y)::INT AS edit_distance FROM pairs
WHERE list_bool_or(list_transform(range(length(x) + 1), lambda n: left(x, n) = left(y, n) AND (
    x[n + 2:] = y[n + 2:] OR x[n + 2:] = y[n + 1:] OR x[n + 1:] = y[n + 2:])))"""

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE people AS (FROM {NORMALIZED_PATIENTS} WHERE {_HAS_COMPLETE_IDENTITY}),
links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM people a JOIN people b USING (first_name, last_name, dob)),
reach (patient_id, reached) AS (
    SELECT DISTINCT patient_id, patient_id FROM {NORMALIZED_PATIENTS} WHERE patient_id != ''
    UNION SELECT patient_id, there FROM reach JOIN links ON here = reached)
SELECT patient_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY 1"""

_FIRST_NON_EMPTY_VALUES = ", ".join(
    f"first({name} ORDER BY row_no) FILTER ({name}::VARCHAR != '') AS {name}"
    for name in FEED_SCHEMAS["patient_records"].names[1:]
)
MERGE_DUPLICATE_PATIENTS = f"""
WITH clusters AS ({PATIENT_IDENTITY_CLUSTERS}),
places AS (SELECT patient_id, min(row_no) AS row_no FROM {NORMALIZED_PATIENTS} GROUP BY 1),
merged AS (
    SELECT master_id, {_FIRST_NON_EMPTY_VALUES}, max(cluster_size) AS merged_ids
    FROM {CLEANED_PATIENTS} JOIN places USING (patient_id) JOIN clusters USING (patient_id) GROUP BY 1),
visits AS (
    SELECT master_id, count(*) AS total, count(*) FILTER (a.patient_id != master_id) AS moved,
           count(*) FILTER ({NO_SHOW}) AS missed
    FROM (SELECT *, {tidied("patient_id")} AS tidy_id FROM {DEDUPLICATED_APPOINTMENTS}) a JOIN clusters c ON tidy_id = c.patient_id
    GROUP BY 1)
SELECT master_id AS patient_id, merged.* EXCLUDE (master_id),
       coalesce(total, 0) AS total_appts, coalesce(moved, 0) AS moved_appts, coalesce(missed, 0) AS no_shows
FROM merged LEFT JOIN visits USING (master_id)"""
