"""Reference SQL (DuckDB dialect) for the data-quality and ingestion jobs
whose result SQL can state without a CSV parser."""

from __future__ import annotations

from incidentlens.plans.core_sql import _WITH, _key, _trim

_VERDICT = """CASE WHEN is_header THEN 'header' WHEN is_empty THEN 'empty' WHEN NOT has_resolution_hours THEN 'short'
  WHEN v_year IS NULL THEN 'bad_year' WHEN v_loss IS NULL THEN 'bad_loss' WHEN v_users IS NULL THEN 'bad_users'
  WHEN v_hours IS NULL THEN 'bad_hours' ELSE 'ok' END"""

INCIDENT_ROW_VALIDATION = _WITH + f"SELECT row_id, file_id, {_VERDICT} AS verdict FROM typed"

MALFORMED_ROW_SUMMARY = _WITH + f"""
, v AS (SELECT file_id, {_VERDICT} AS verdict FROM typed)
SELECT v.file_id, f.sender, v.verdict, count(*) AS row_count
FROM v LEFT JOIN incident_files f ON f.file_id = v.file_id
GROUP BY v.file_id, f.sender, v.verdict
"""

_FIRST_CSV_FIELD = "split_part(regexp_replace(text, '^' || chr(65279), ''), ',', 1)"

FILE_RECONCILIATION = _WITH + f"""
, feed AS (SELECT file_id, count(*) AS n FROM typed WHERE NOT is_header AND NOT is_empty GROUP BY 1),
csv AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM incident_lines
  WHERE {_trim("regexp_replace(text, '^' || chr(65279), '')")} <> ''
    AND coalesce({_trim(_FIRST_CSV_FIELD)} <> 'Country', true)
  GROUP BY 1)
SELECT f.file_id, f.channel, f.declared_rows,
       CAST(coalesce(CASE f.channel WHEN 'feed' THEN feed.n WHEN 'csv' THEN csv.n END, 0) AS BIGINT) AS received_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(CASE f.channel WHEN 'feed' THEN feed.n WHEN 'csv' THEN csv.n END, 0) = f.declared_rows THEN 'match'
            WHEN coalesce(CASE f.channel WHEN 'feed' THEN feed.n WHEN 'csv' THEN csv.n END, 0) < f.declared_rows THEN 'short'
            ELSE 'over' END AS status
FROM incident_files f LEFT JOIN feed ON feed.file_id = f.file_id LEFT JOIN csv ON csv.file_id = f.file_id
"""

_SPELLING_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS field, {c} AS raw_value FROM typed_src" for c in
    ("country", "attack_type", "target_industry", "attack_source", "vulnerability", "defense")
)

LABEL_SPELLING_PROFILE = f"""
WITH typed_src AS (SELECT * FROM incident_rows WHERE NOT coalesce({_trim('country')} = 'Country', false)),
longform AS ({_SPELLING_PARTS})
SELECT field, raw_value, {_key('raw_value')} AS trimmed, count(*) AS row_count FROM longform GROUP BY field, raw_value
"""

_DATA_ROWS = (
    "SELECT * FROM incident_rows WHERE NOT coalesce(" + _trim("country") + " = 'Country', false) AND NOT ("
    + " AND ".join(f"{c} IS NULL" for c in ("country", "year", "attack_type", "target_industry", "financial_loss",
                                             "affected_users", "attack_source", "vulnerability", "defense", "resolution_hours"))
    + ")"
)

DUPLICATE_INCIDENT_RECORDS = f"""
WITH d AS ({_DATA_ROWS})
SELECT min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT file_id) AS files
FROM d
GROUP BY country, year, attack_type, target_industry, financial_loss, affected_users, attack_source, vulnerability,
         defense, resolution_hours, extra_fields
HAVING count(*) >= 2
"""

DISTINCT_INCIDENTS_BY_COUNTRY = f"""
WITH d AS ({_DATA_ROWS} AND country IS NOT NULL)
SELECT {_key('country')} AS country, count(*) AS incidents,
       count(DISTINCT {{'a': country, 'b': year, 'c': attack_type, 'd': target_industry, 'e': financial_loss,
                        'f': affected_users, 'g': attack_source, 'h': vulnerability, 'i': defense,
                        'j': resolution_hours}}) AS distinct_incidents
FROM d GROUP BY 1
"""

LATE_ARRIVAL_PROFILE = _WITH + """
SELECT CAST(year(f.received_at) AS INTEGER) AS received_year, t.v_year AS year,
       CAST(year(f.received_at) AS INTEGER) - t.v_year AS lag_years, count(*) AS row_count
FROM typed t JOIN incident_files f ON f.file_id = t.file_id
WHERE NOT t.is_header AND t.v_year IS NOT NULL
GROUP BY 1, 2
"""

VALUE_OCCURRENCES_IN_LINES = """
SELECT 'Brazil' AS value, occurrences FROM (
  SELECT CAST(sum(len(list_filter(string_split(regexp_replace(text, ',+$', ''), ','), lambda c: c = 'Brazil')))
              AS BIGINT) AS occurrences
  FROM incident_lines)
WHERE occurrences > 0
"""

INGEST_INCIDENT_ROWS = _WITH + """
SELECT row_id, file_id, line_no, ingested_at AT TIME ZONE 'UTC' AS ingested_at, k_country AS country, v_year AS year,
       k_attack_type AS attack_type,
       k_target_industry AS target_industry, v_loss AS financial_loss, v_users AS affected_users,
       k_attack_source AS attack_source, k_vulnerability AS vulnerability, k_defense AS defense,
       v_hours AS resolution_hours
FROM typed WHERE NOT is_header AND NOT is_empty
"""

INCREMENTAL_FILE_INGEST = _WITH + """
, q AS (SELECT file_id, CAST(row_number() OVER (ORDER BY received_at, file_id) AS INTEGER) AS load_seq
        FROM incident_files WHERE channel = 'feed'),
n AS (SELECT file_id, count(*) AS c FROM typed WHERE NOT is_header AND NOT is_empty GROUP BY 1)
SELECT q.file_id, q.load_seq, CAST(coalesce(n.c, 0) AS BIGINT) AS rows_loaded FROM q LEFT JOIN n ON n.file_id = q.file_id
"""
