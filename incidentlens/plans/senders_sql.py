"""Reference SQL (DuckDB dialect) for the sender reports and the running summary."""

from __future__ import annotations

from incidentlens.plans.core_sql import _ALL, _WITH, _dec, _int, _key, _trim
from incidentlens.plans.lines_sql import _PARSED

_RECORDS = _PARSED + (
    ", fields_of AS (SELECT file_id, " + ", ".join(_ALL) + " FROM incident_rows UNION ALL SELECT file_id, "
    + ", ".join(f"fields[{k + 1}]" for k in range(len(_ALL))) + " FROM parsed)"
)

SENDER_QUALITY_REPORT = _RECORDS + f""",
judged AS (SELECT file_id, count(*) AS records,
    count(*) FILTER ({_int('year')} IS NOT NULL AND {_int('affected_users')} IS NOT NULL AND {_int('resolution_hours')} IS NOT NULL AND {_dec('financial_loss')} IS NOT NULL) AS usable
  FROM fields_of WHERE coalesce({_trim('country')} <> 'Country', true) AND coalesce({', '.join(_key(c) for c in _ALL)}) IS NOT NULL GROUP BY file_id),
placed AS (SELECT f.file_id, f.sender, f.redelivery_of,
    (SELECT {{'region': {_key('p.region')}, 'sector': {_key('p.sector')}}} FROM sender_profiles p
     WHERE p.sender = f.sender AND p.valid_from <= f.received_at ORDER BY p.valid_from DESC, p.profile_id DESC LIMIT 1) AS profile
  FROM incident_files f)
SELECT sender, profile.region AS region, profile.sector AS sector, count(*) AS deliveries, count(redelivery_of) AS resent_deliveries,
  coalesce(sum(records), 0)::BIGINT AS records, coalesce(sum(usable), 0)::BIGINT AS usable_records, sum(usable) / sum(records) AS usable_share
FROM placed LEFT JOIN judged USING (file_id) GROUP BY ALL
"""

DELIVERY_LATENCY_PROFILE = _RECORDS + f""",
newest AS (SELECT file_id, sender, received_at, max({_int('year')}) AS year FROM incident_files JOIN fields_of USING (file_id)
  WHERE coalesce({_trim('country')} <> 'Country', true) AND {_int('year')} BETWEEN 1 AND year(received_at) GROUP BY ALL),
late AS (SELECT sender, epoch_us(received_at - make_timestamptz(year, 1, 1, 0, 0, 0)) / 3600000000.0 AS hours FROM newest),
spread AS (SELECT sender, count(*) AS n, min(hours) AS a, quantile_disc(hours, 0.5) AS b, quantile_disc(hours, 0.9) AS c, max(hours) AS d FROM late GROUP BY sender)
SELECT sender, count(*) AS deliveries, coalesce(any_value(n), 0) AS dated_deliveries, any_value(a) AS min_hours, any_value(b) AS p50_hours,
  any_value(c) AS p90_hours, any_value(d) AS max_hours
FROM incident_files LEFT JOIN spread USING (sender) GROUP BY sender
"""

INCREMENTAL_INCIDENT_SUMMARY = _WITH + """,
last AS (SELECT max_by(file_id, (received_at, file_id)) AS file_id FROM incident_files WHERE channel = 'feed' GROUP BY coalesce(redelivery_of, file_id))
SELECT k_country AS country, k_attack_type AS attack_type, v_year AS year, count(*) AS incidents, count(v_loss) AS loss_rows,
  sum(v_loss)::DOUBLE AS loss_sum, count(v_hours) AS hours_rows, sum(v_hours)::BIGINT AS hours_sum
FROM typed JOIN last USING (file_id) WHERE NOT is_header AND has_country AND has_attack_type AND v_year IS NOT NULL GROUP BY ALL
"""
