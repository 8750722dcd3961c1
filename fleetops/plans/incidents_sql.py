"""Reference SQL (DuckDB dialect) for the incident job."""

from .status_sql import BASE
from .telemetry_sql import PARSED

ERROR_INCIDENTS_SQL = f"""
WITH {BASE}, {PARSED},
seen AS (
  SELECT *, row_number() OVER w AS n, lag(workload_status) OVER w AS status_before, lag(taken_at) OVER w AS quiet_at
  FROM units WHERE unit IS NOT NULL WINDOW w AS (PARTITION BY deployment, unit ORDER BY taken_at, snapshot_id)),
changes AS (
  SELECT *, lead(taken_at) OVER (PARTITION BY deployment, unit ORDER BY taken_at, snapshot_id) AS ended_at
  FROM seen WHERE n = 1 OR status_before IS DISTINCT FROM workload_status),
incidents AS (SELECT * FROM changes WHERE workload_status = 'error')
SELECT i.deployment, i.unit, i.snapshot_id, i.application, i.taken_at AS started_at, i.ended_at,
       (epoch_us(i.ended_at) - epoch_us(i.taken_at)) / 1e6 AS seconds, count(p.line_id) AS error_lines,
       arg_min(p.message, (p.received_at, p.line_id)) AS first_message
FROM incidents i LEFT JOIN parsed p
  ON p.deployment = i.deployment AND p.application = i.application AND upper(p.level) = 'ERROR'
 AND (i.quiet_at IS NULL OR p.received_at > i.quiet_at) AND (i.ended_at IS NULL OR p.received_at < i.ended_at)
GROUP BY ALL
"""
