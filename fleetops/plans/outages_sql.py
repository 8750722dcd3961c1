"""Reference SQL (DuckDB dialect) for the outage job: every window of every target, one by one."""

TARGET_OUTAGES_SQL = """
WITH s AS (
  SELECT deployment, target_id, epoch_us(ts) // 30000000 AS w,
         bool_or(value IS NOT NULL AND NOT isnan(value)) AS usable,
         coalesce(bool_or(metric = 'up' AND value = 0), false) AS failed
  FROM metric_samples GROUP BY ALL),
h AS (
  SELECT deployment, epoch_us(ts) // 30000000 AS w, coalesce(bool_or(healthy), false) AS healthy FROM agent_health GROUP BY ALL),
last AS (SELECT deployment, max(w) AS w FROM (SELECT deployment, w FROM s UNION ALL SELECT deployment, w FROM h) GROUP BY ALL),
every AS (
  SELECT f.deployment, f.target_id, unnest(range(f.w, last.w + 1)) AS w
  FROM (SELECT deployment, target_id, min(w) AS w FROM s GROUP BY ALL) f JOIN last USING (deployment)),
down AS (
  SELECT e.*, coalesce(s.failed, false) OR coalesce(h.healthy, false) AS own,
         e.w - row_number() OVER (PARTITION BY e.deployment, e.target_id ORDER BY e.w) AS run
  FROM every e LEFT JOIN s USING (deployment, target_id, w) LEFT JOIN h ON h.deployment = e.deployment AND h.w = e.w
  WHERE NOT (coalesce(s.usable, false) AND NOT coalesce(s.failed, false)))
SELECT deployment, target_id, make_timestamp(min(w) * 30000000) AS started_at, make_timestamp((max(w) + 1) * 30000000) AS ended_at,
       count(*) FILTER (own) AS target_windows, count(*) FILTER (NOT own) AS agent_windows
FROM down GROUP BY deployment, target_id, run
"""
