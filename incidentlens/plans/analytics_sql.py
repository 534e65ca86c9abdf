"""Reference SQL (DuckDB dialect) stating what the further analytics return.

Built on the typed feed view of :mod:`incidentlens.plans.core_sql`; tests
compare each statement with its Spark job.
"""

from __future__ import annotations

from incidentlens.plans.core_sql import _WITH

COSTLIEST_INCIDENTS_BY_COUNTRY = _WITH + """
SELECT country, CAST(rn AS INTEGER) AS rank, row_id, financial_loss, attack_type, year FROM (
  SELECT k_country AS country, row_id, v_loss AS financial_loss, raw_attack_type AS attack_type, raw_year AS year,
         row_number() OVER (PARTITION BY k_country ORDER BY v_loss DESC, row_id ASC) AS rn
  FROM typed WHERE NOT is_header AND has_country AND v_loss IS NOT NULL)
WHERE rn <= 5
"""

RESOLUTION_QUANTILES_BY_VULNERABILITY = _WITH + """
, h AS (
  SELECT k_vulnerability AS vulnerability, v_hours AS hours, count(*) AS c
  FROM typed WHERE NOT is_header AND has_vulnerability AND v_hours IS NOT NULL GROUP BY 1, 2),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY vulnerability ORDER BY hours ROWS UNBOUNDED PRECEDING) AS cu,
         sum(c) OVER (PARTITION BY vulnerability) AS n
  FROM h)
SELECT vulnerability, CAST(max(n) AS BIGINT) AS n,
       min(hours) FILTER (WHERE cu * 100 >= n * 50) AS p50,
       min(hours) FILTER (WHERE cu * 100 >= n * 90) AS p90,
       min(hours) FILTER (WHERE cu * 100 >= n * 99) AS p99
FROM cum GROUP BY 1
"""

RESOLUTION_HOURS_HISTOGRAM_BY_DEFENSE = _WITH + """
SELECT k_defense AS defense, CAST(floor(v_hours / 12.0) * 12 AS INTEGER) AS bucket_start, count(*) AS incidents
FROM typed WHERE NOT is_header AND has_defense AND v_hours IS NOT NULL GROUP BY 1, 2
"""

DEFENSE_RANKING_BY_COUNTRY = _WITH + """
, m AS (
  SELECT k_country AS country, k_defense AS defense, count(*) AS incidents, sum(v_hours) AS s
  FROM typed WHERE NOT is_header AND has_country AND has_defense AND v_hours IS NOT NULL GROUP BY 1, 2)
SELECT country, defense, incidents, CAST(s AS DOUBLE) / incidents AS avg_resolution_hours,
       CAST(rank() OVER (PARTITION BY country
                         ORDER BY (CAST(s AS HUGEINT) * CAST(10000000000000000 AS HUGEINT)) // incidents) AS INTEGER) AS rank
FROM m
"""

DEFENSE_MATRIX_BY_COUNTRY = _WITH + """
SELECT k_country AS country,
  CAST(sum(v_hours) FILTER (WHERE k_defense = 'AI-based Detection') AS DOUBLE) / count(*) FILTER (WHERE k_defense = 'AI-based Detection') AS ai_based_detection,
  CAST(sum(v_hours) FILTER (WHERE k_defense = 'Antivirus') AS DOUBLE) / count(*) FILTER (WHERE k_defense = 'Antivirus') AS antivirus,
  CAST(sum(v_hours) FILTER (WHERE k_defense = 'Encryption') AS DOUBLE) / count(*) FILTER (WHERE k_defense = 'Encryption') AS encryption,
  CAST(sum(v_hours) FILTER (WHERE k_defense = 'Firewall') AS DOUBLE) / count(*) FILTER (WHERE k_defense = 'Firewall') AS firewall,
  CAST(sum(v_hours) FILTER (WHERE k_defense = 'VPN') AS DOUBLE) / count(*) FILTER (WHERE k_defense = 'VPN') AS vpn
FROM typed
WHERE NOT is_header AND has_country AND has_defense AND v_hours IS NOT NULL
  AND k_defense IN ('AI-based Detection', 'Antivirus', 'Encryption', 'Firewall', 'VPN')
GROUP BY 1
"""

INCIDENT_ROLLUP_COUNTRY_ATTACK = _WITH + """
SELECT CASE grouping(k_country, k_attack_type) WHEN 0 THEN 'country_attack' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       k_country AS country, k_attack_type AS attack_type, count(*) AS incidents,
       CAST(sum(v_loss) AS DOUBLE) AS total_loss
FROM typed WHERE NOT is_header AND has_country AND has_attack_type
GROUP BY ROLLUP (k_country, k_attack_type)
"""

LOSS_PER_USER_BY_INDUSTRY = _WITH + """
SELECT k_target_industry AS target_industry, count(*) AS incidents, CAST(sum(v_loss) AS DOUBLE) AS total_loss,
       CAST(sum(CAST(v_users AS BIGINT)) AS BIGINT) AS total_affected_users,
       CASE WHEN sum(v_users) > 0 THEN CAST(sum(v_loss) AS DOUBLE) * 1000000 / CAST(sum(v_users) AS BIGINT) END AS loss_per_user
FROM typed WHERE NOT is_header AND has_target_industry AND v_loss IS NOT NULL AND v_users IS NOT NULL GROUP BY 1
"""

LOSS_OUTLIERS_BY_ATTACK_TYPE = _WITH + """
, r AS (SELECT row_id, k_attack_type AS attack_type, CAST(v_loss AS DOUBLE) AS loss, v_loss
        FROM typed WHERE NOT is_header AND has_attack_type AND v_loss IS NOT NULL),
s AS (SELECT attack_type, CAST(sum(v_loss) AS DOUBLE) / count(*) AS m, stddev_pop(loss) AS sd FROM r GROUP BY 1)
SELECT r.row_id, r.attack_type, r.loss AS financial_loss, (r.loss - s.m) / s.sd AS z_score
FROM r JOIN s ON r.attack_type IS NOT DISTINCT FROM s.attack_type
WHERE s.sd > 0 AND abs(r.loss - s.m) > 3 * s.sd
"""

LOSS_CONCENTRATION_BY_COUNTRY = _WITH + """
, r AS (SELECT k_country AS country, v_loss FROM typed WHERE NOT is_header AND has_country AND v_loss IS NOT NULL),
ranked AS (SELECT country, v_loss, row_number() OVER (PARTITION BY country ORDER BY v_loss DESC) AS rn,
                  count(*) OVER (PARTITION BY country) AS n FROM r)
SELECT country, max(n) AS incidents, CAST(sum(v_loss) AS DOUBLE) AS total_loss,
       CAST(sum(v_loss) FILTER (WHERE rn <= ceil(n / 10.0)) AS DOUBLE) AS top_decile_loss,
       CASE WHEN sum(v_loss) <> 0 THEN CAST(sum(v_loss) FILTER (WHERE rn <= ceil(n / 10.0)) AS DOUBLE) / CAST(sum(v_loss) AS DOUBLE) END
         AS top_decile_share
FROM ranked GROUP BY 1
"""

_YEAR_COUNTS = """
, py AS (
  SELECT k_country AS country, k_attack_type AS attack_type, v_year AS year, count(*) AS incidents
  FROM typed WHERE NOT is_header AND has_country AND has_attack_type AND v_year IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT country, attack_type, count(*) AS periods, arg_min(incidents, year) AS first_count,
         arg_max(incidents, year) AS last_count FROM py GROUP BY 1, 2)
"""

TREND_DIRECTION_SUMMARY = _WITH + _YEAR_COUNTS + """
SELECT attack_type, count(*) FILTER (WHERE last_count > first_count) AS rising,
       count(*) FILTER (WHERE last_count = first_count) AS flat,
       count(*) FILTER (WHERE last_count < first_count) AS falling, count(*) AS groups
FROM g WHERE periods >= 2 GROUP BY 1
"""

INCIDENT_OVERVIEW_BY_YEAR = _WITH + """
SELECT v_year AS year, count(*) AS incidents, CAST(sum(v_loss) AS DOUBLE) AS total_loss,
       CAST(sum(v_loss) AS DOUBLE) / count(v_loss) AS avg_loss,
       CAST(sum(CAST(v_users AS BIGINT)) AS BIGINT) AS total_affected_users,
       CAST(sum(v_hours) AS DOUBLE) / count(v_hours) AS avg_resolution_hours
FROM typed WHERE NOT is_header AND v_year IS NOT NULL GROUP BY 1
"""

_LOSS_CY = """
, cy AS (
  SELECT k_country AS country, v_year AS year, count(*) AS incidents, sum(v_loss) AS loss
  FROM typed WHERE NOT is_header AND has_country AND v_year IS NOT NULL AND v_loss IS NOT NULL GROUP BY 1, 2)
"""

LOSS_BY_COUNTRY_YEAR = _WITH + _LOSS_CY + """
SELECT country, year, incidents, CAST(loss AS DOUBLE) AS total_loss, CAST(loss AS DOUBLE) / incidents AS avg_loss FROM cy
"""

ATTACK_TYPE_SHARE_BY_COUNTRY = _WITH + """
, c AS (SELECT k_country AS country, k_attack_type AS attack_type, count(*) AS incidents
        FROM typed WHERE NOT is_header AND has_country AND has_attack_type GROUP BY 1, 2)
SELECT country, attack_type, incidents, CAST(sum(incidents) OVER (PARTITION BY country) AS BIGINT) AS country_incidents,
       incidents / sum(incidents) OVER (PARTITION BY country) * 100 AS share_pct
FROM c
"""

INCIDENTS_YEAR_OVER_YEAR_BY_COUNTRY = _WITH + """
, c AS (SELECT k_country AS country, v_year AS year, count(*) AS incidents
        FROM typed WHERE NOT is_header AND has_country AND v_year IS NOT NULL GROUP BY 1, 2)
SELECT a.country, a.year, a.incidents, coalesce(b.incidents, 0) AS prev_incidents,
       CASE WHEN coalesce(b.incidents, 0) <> 0 THEN (a.incidents - b.incidents) / b.incidents * 100 END AS change_pct
FROM c a LEFT JOIN c b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
"""

CUMULATIVE_LOSS_BY_COUNTRY = _WITH + _LOSS_CY + """
SELECT country, year, CAST(loss AS DOUBLE) AS total_loss,
       CAST(sum(loss) OVER (PARTITION BY country ORDER BY year ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_loss
FROM cy
"""

ATTACK_PATTERN_RANK_CHANGES = _WITH + """
, c AS (SELECT v_year AS year, k_attack_type AS attack_type, k_vulnerability AS vulnerability, count(*) AS incidents
        FROM typed WHERE NOT is_header AND has_attack_type AND has_vulnerability AND v_year IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rank FROM c)
SELECT a.year, a.attack_type, a.vulnerability, a.incidents, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON b.year = a.year - 1 AND a.attack_type IS NOT DISTINCT FROM b.attack_type
  AND a.vulnerability IS NOT DISTINCT FROM b.vulnerability
"""

LINEAR_TREND_BY_COUNTRY_ATTACK = _WITH + """
, g AS (SELECT k_country AS country, k_attack_type AS attack_type, count(*) AS incidents,
               sum(CAST(v_year AS DOUBLE) - 2019.5) AS sxy
        FROM typed WHERE NOT is_header AND has_country AND has_attack_type AND v_year BETWEEN 2015 AND 2024 GROUP BY 1, 2)
SELECT country, attack_type, incidents, sxy / 82.5 AS slope,
       incidents / 10.0 - sxy / 82.5 * 2019.5 AS intercept,
       incidents / 10.0 - sxy / 82.5 * 2019.5 + sxy / 82.5 * 2025.0 AS forecast_2025
FROM g
"""

SOURCE_VULNERABILITY_CROSSTAB = _WITH + """
, c AS (SELECT k_attack_source AS attack_source, k_vulnerability AS vulnerability, count(*) AS incidents
        FROM typed WHERE NOT is_header AND has_attack_source AND has_vulnerability GROUP BY 1, 2)
SELECT attack_source, vulnerability, incidents, incidents / sum(incidents) OVER (PARTITION BY attack_source) * 100 AS source_share_pct
FROM c
"""

WORST_LOSS_YEAR_BY_COUNTRY = _WITH + _LOSS_CY + """
SELECT country, year, total_loss, incidents, country_total_loss FROM (
  SELECT country, year, CAST(loss AS DOUBLE) AS total_loss, incidents,
         CAST(sum(loss) OVER (PARTITION BY country) AS DOUBLE) AS country_total_loss,
         row_number() OVER (PARTITION BY country ORDER BY loss DESC, year ASC) AS rn
  FROM cy)
WHERE rn = 1
"""

FIRST_SEEN_PATTERNS_BY_COUNTRY = _WITH + """
SELECT k_country AS country, k_attack_type AS attack_type, k_vulnerability AS vulnerability,
       min(v_year) AS first_year, max(v_year) AS last_year, CAST(count(DISTINCT v_year) AS INTEGER) AS years_seen,
       count(*) AS incidents
FROM typed WHERE NOT is_header AND has_country AND has_attack_type AND has_vulnerability AND v_year IS NOT NULL
GROUP BY 1, 2, 3
"""

INCIDENT_SUMMARY_TABLE = _WITH + """
SELECT k_country AS country, k_attack_type AS attack_type, v_year AS year, count(*) AS incidents,
       count(v_loss) AS loss_rows, CAST(sum(v_loss) AS DOUBLE) AS loss_sum,
       count(v_hours) AS hours_rows, CAST(sum(v_hours) AS BIGINT) AS hours_sum
FROM typed WHERE NOT is_header AND has_country AND has_attack_type AND v_year IS NOT NULL GROUP BY 1, 2, 3
"""

RESOLUTION_TREND_BY_DEFENSE = _WITH + """
, y AS (SELECT k_defense AS defense, v_year AS year, count(*) AS incidents,
               CAST(sum(v_hours) AS DOUBLE) / count(*) AS avg_resolution_hours
        FROM typed WHERE NOT is_header AND has_defense AND v_year IS NOT NULL AND v_hours IS NOT NULL GROUP BY 1, 2)
SELECT a.defense, a.year, a.incidents, a.avg_resolution_hours, b.avg_resolution_hours AS prev_avg_resolution_hours,
       a.avg_resolution_hours - b.avg_resolution_hours AS change_hours
FROM y a LEFT JOIN y b ON a.defense IS NOT DISTINCT FROM b.defense AND b.year = a.year - 1
"""

LOSS_SHARE_BY_SOURCE_AND_INDUSTRY = _WITH + """
, c AS (SELECT k_target_industry AS target_industry, k_attack_source AS attack_source, count(*) AS incidents,
               sum(v_loss) AS loss
        FROM typed WHERE NOT is_header AND has_target_industry AND has_attack_source AND v_loss IS NOT NULL GROUP BY 1, 2)
SELECT target_industry, attack_source, incidents, CAST(loss AS DOUBLE) AS total_loss,
       CASE WHEN sum(loss) OVER (PARTITION BY target_industry) <> 0
            THEN CAST(loss AS DOUBLE) / CAST(sum(loss) OVER (PARTITION BY target_industry) AS DOUBLE) * 100 END AS loss_share_pct
FROM c
"""
