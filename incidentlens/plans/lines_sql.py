"""Reference SQL (DuckDB dialect) for the CSV line jobs.

Lines are cut on commas outside double quotes, quoted fields unquoted and
trailing empty fields dropped, after removing a leading byte-order mark
and a trailing carriage return.  Stated for well-formed quoting.
"""

from __future__ import annotations

from incidentlens.plans.core_sql import _dec, _int, _key, _trim

_BODY = "regexp_replace(regexp_replace(text, '^' || chr(65279), ''), chr(13) || '$', '')"

_PARSED = f"""
WITH distinct_lines AS (SELECT file_id, line_no, any_value(text) AS text FROM incident_lines GROUP BY 1, 2),
cleaned AS (SELECT file_id, line_no, {_BODY} AS line FROM distinct_lines),
cut AS (SELECT file_id, line_no, line, regexp_replace(line, '(,("")?)+$', '') AS body FROM cleaned),
parsed AS (
  SELECT file_id, line_no, {_trim('line')} = '' AS is_blank,
         CASE WHEN {_trim('line')} = '' OR body = '' OR body = '""' THEN []::VARCHAR[]
              ELSE list_transform(regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
                                  lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                                 THEN replace(f[2:-2], '""', '"') ELSE f END)
         END AS fields
  FROM cut)
"""

LINE_WIDTH_PROFILE = _PARSED + """
SELECT CAST(len(fields) AS INTEGER) AS fields, count(*) AS lines FROM parsed GROUP BY 1
"""

_F = {name: f"fields[{i + 1}]" for i, name in enumerate(
    ("country", "year", "attack_type", "target_industry", "financial_loss", "affected_users",
     "attack_source", "vulnerability", "defense", "resolution_hours"))}

INGEST_INCIDENT_LINES = _PARSED + f"""
SELECT file_id, line_no,
       {_key(_F['country'])} AS country, {_int(_F['year'])} AS year, {_key(_F['attack_type'])} AS attack_type,
       {_key(_F['target_industry'])} AS target_industry, {_dec(_F['financial_loss'])} AS financial_loss,
       {_int(_F['affected_users'])} AS affected_users, {_key(_F['attack_source'])} AS attack_source,
       {_key(_F['vulnerability'])} AS vulnerability, {_key(_F['defense'])} AS defense,
       {_int(_F['resolution_hours'])} AS resolution_hours
FROM parsed
WHERE NOT is_blank AND NOT coalesce({_trim("fields[1]")} = 'Country', false)
"""
