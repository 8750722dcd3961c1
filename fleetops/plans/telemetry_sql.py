"""Reference SQL (DuckDB dialect) for the log and metric jobs."""

from ..functions.logs import CONSOLE, CONTAINER, SYSLOG

PARSED = f"""
lines AS (
  SELECT DISTINCT line_id, stream, received_at, deployment AS row_dep, application AS row_app,
         regexp_replace(line, chr(27) || '\\[[0-9;]*m', '', 'g') AS s
  FROM log_lines),
flags AS (
  SELECT *, regexp_matches(s, '(?s){SYSLOG}') AS is_sys, regexp_matches(s, '(?s){CONSOLE}') AS is_con,
         regexp_matches(s, '(?s){CONTAINER}') AS is_ctr FROM lines),
parsed AS (
  SELECT line_id, stream, received_at,
         CASE WHEN is_sys THEN regexp_extract(s, '(?s){SYSLOG}', 3) END AS recipe,
         CASE WHEN is_sys THEN regexp_extract(s, '(?s){SYSLOG}', 4)
              WHEN is_con THEN regexp_extract(s, '(?s){CONSOLE}', 1)
              WHEN is_ctr THEN regexp_extract(s, '(?s){CONTAINER}', 3) END AS level,
         CASE WHEN is_sys THEN regexp_extract(s, '(?s){SYSLOG}', 5) || ':' || regexp_extract(s, '(?s){SYSLOG}', 6)
              WHEN is_ctr THEN row_dep END AS deployment,
         CASE WHEN is_sys THEN regexp_extract(s, '(?s){SYSLOG}', 7)
              WHEN is_ctr THEN regexp_extract(s, '(?s){CONTAINER}', 1) ELSE row_app END AS application,
         CASE WHEN is_sys THEN regexp_extract(s, '(?s){SYSLOG}', 8)
              WHEN is_con THEN regexp_extract(s, '(?s){CONSOLE}', 2)
              WHEN is_ctr THEN regexp_extract(s, '(?s){CONTAINER}', 4) ELSE s END AS message,
         is_sys OR is_con OR is_ctr AS parsed
  FROM flags)
"""
PARSE_LOGS_SQL = f"WITH {PARSED} SELECT * FROM parsed"
LOG_LEVEL_COUNTS_SQL = f"""
WITH {PARSED}
SELECT deployment, level, date_trunc('hour', received_at) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE NOT parsed) AS unparsed
FROM parsed GROUP BY ALL
"""
LOG_MESSAGE_PATTERNS_SQL = f"""
WITH {PARSED}
SELECT upper(level) AS level, regexp_replace(message, '[A-Za-z_.-]*[0-9][A-Za-z0-9_.-]*', '<*>', 'g') AS pattern,
       count(*) AS lines, count(DISTINCT deployment) AS deployments, min(received_at) AS first_at, max(received_at) AS last_at
FROM parsed GROUP BY ALL
"""
WINDOWED = """
samples AS (SELECT DISTINCT * FROM metric_samples),
win AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 30000000) * 30) AS window_start,
         to_timestamp(floor(epoch_us(ts) / 30000000) * 30 + 30) AS window_end FROM samples),
flagged AS (SELECT *, ingested_at > window_end + INTERVAL 10 MINUTE AS late FROM win),
windows AS (
  SELECT target_id, metric, window_start, window_end, arg_max_null(value, (ts, sample_id)) AS last_value,
         count(*) AS n_samples
  FROM flagged WHERE NOT late GROUP BY ALL)
"""
SCRAPE_WINDOWS_SQL = f"WITH {WINDOWED} SELECT * FROM windows"
LATE_SAMPLE_QUARANTINE_SQL = f"""
WITH {WINDOWED}
SELECT sample_id, target_id, metric, ts, ingested_at,
       (epoch_us(ingested_at) - epoch_us(window_end)) / 1e6 AS delay_seconds
FROM flagged WHERE late
"""
SCRAPE_GAPS_SQL = f"""
WITH {WINDOWED}
SELECT target_id, metric, min(window_start) AS first_window, max(window_start) AS last_window,
       CAST((epoch(max(window_start)) - epoch(min(window_start))) / 30 + 1 AS BIGINT) AS expected,
       CAST((epoch(max(window_start)) - epoch(min(window_start))) / 30 + 1 AS BIGINT) - count(*) AS missing
FROM windows GROUP BY ALL
"""
STALE_SERIES_SQL = """
WITH ref AS (SELECT max(ts) AS t FROM metric_samples)
SELECT target_id, metric, max(deployment) AS deployment, max(ts) AS last_ts,
       (epoch_us(any_value(ref.t)) - epoch_us(max(ts))) / 1e6 AS stale_seconds
FROM metric_samples, ref GROUP BY target_id, metric
HAVING (epoch_us(any_value(ref.t)) - epoch_us(max(ts))) / 1e6 > 300
"""
TARGET_AVAILABILITY_SQL = """
SELECT target_id, max(deployment) AS deployment, count(*) AS n_samples,
       count(*) FILTER (WHERE value = 1.0) / count(*) AS up_ratio
FROM (SELECT DISTINCT * FROM metric_samples)
-- Tested on the text form: isnan() can be folded to false from Parquet statistics, which omit NaN.
WHERE metric = 'up' AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
GROUP BY target_id
"""
METRIC_RATE_PER_WINDOW_SQL = """
WITH s AS (
  SELECT DISTINCT sample_id, target_id, metric, ts, value FROM metric_samples
  WHERE ends_with(metric, '_total') AND value >= 0 AND NOT regexp_matches(CAST(value AS VARCHAR), '(?i)nan|inf')),
steps AS (SELECT *, lag(value) OVER (PARTITION BY target_id, metric ORDER BY ts, sample_id) AS before FROM s)
SELECT target_id, metric, time_bucket(INTERVAL 30 SECOND, ts) AS window_start,
       sum(CASE WHEN value < before THEN value ELSE value - before END) AS increase,
       sum(CASE WHEN value < before THEN value ELSE value - before END) / 30 AS rate,
       count(*) FILTER (WHERE value < before) AS resets
FROM steps WHERE before IS NOT NULL GROUP BY ALL
"""
