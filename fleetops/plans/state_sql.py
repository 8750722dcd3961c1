"""Reference SQL (DuckDB dialect) for the key-value state jobs."""

from .status_sql import BASE

OPS = "ops AS (SELECT DISTINCT op_id, deployment, session_id, op, kv_key, kv_value, ts FROM kv_log)"
LATEST = OPS + """,
latest AS (
  SELECT deployment, kv_key, kv_value, ts, op_id FROM (
    SELECT *, row_number() OVER (PARTITION BY deployment, kv_key ORDER BY ts DESC, op_id DESC) AS rn
    FROM ops WHERE op = 'set') WHERE rn = 1)
"""

LATEST_STATE_SQL = f"WITH {LATEST} SELECT * FROM latest"
STATE_AS_OF_SQL = f"""
WITH {OPS}
SELECT r.op_id, r.deployment, r.kv_key, r.ts,
       (SELECT w.kv_value FROM ops w
        WHERE w.op = 'set' AND w.deployment = r.deployment AND w.kv_key = r.kv_key
          AND (w.ts < r.ts OR (w.ts = r.ts AND w.op_id < r.op_id))
        ORDER BY w.ts DESC, w.op_id DESC LIMIT 1) AS value
FROM ops r WHERE r.op = 'get'
"""
KV_VALUE_HISTORY_SQL = f"""
WITH {OPS}
SELECT op_id, deployment, kv_key, ts, kv_value FROM (
  SELECT *, row_number() OVER w AS rn, lag(kv_value) OVER w AS prev FROM ops WHERE op = 'set'
  WINDOW w AS (PARTITION BY deployment, kv_key ORDER BY ts, op_id))
WHERE rn = 1 OR prev IS DISTINCT FROM kv_value
"""
ADDON_INSTALL_FLAGS_SQL = f"""
WITH {OPS}
SELECT deployment, regexp_extract(kv_key, '^[^.]+\\.addon\\.installed\\.(.+)$', 1) AS session,
       coalesce(arg_max_null(kv_value, (ts, op_id)) = 'true', false) AS installed,
       min(ts) FILTER (WHERE kv_value = 'true') AS first_set_at
FROM ops WHERE op = 'set' AND regexp_matches(kv_key, '^[^.]+\\.addon\\.installed\\.(.+)$')
GROUP BY ALL
"""
STEP_RESULTS_WRITE_SQL = f"""
WITH {OPS}
SELECT deployment, step, phase, message,
       CASE WHEN starts_with(message, 'Failed') THEN 1 ELSE 0 END AS return_code,
       (NOT coalesce(starts_with(message, 'Failed'), false)) AND message IS NOT NULL AS is_complete
FROM (
  SELECT deployment, split_part(kv_key, '.', 2) AS step, split_part(kv_key, '.', 3) AS phase, kv_value AS message,
         row_number() OVER (PARTITION BY deployment, split_part(kv_key, '.', 2), split_part(kv_key, '.', 3)
                            ORDER BY ts DESC, op_id DESC) AS rn
  FROM ops WHERE op = 'set' AND len(string_split(kv_key, '.')) = 4 AND split_part(kv_key, '.', 4) = 'result')
WHERE rn = 1
"""
VARS = LATEST + """,
vars AS (
  SELECT l.deployment, substr(l.kv_key, length(d.recipe) + 7) AS token, l.kv_value AS value
  FROM latest l JOIN deployments d USING (deployment)
  WHERE starts_with(l.kv_key, d.recipe || '.vars.'))
"""
RESOLVE_WITH_FALLBACK_SQL = f"""
WITH {BASE}, {VARS},
cand AS (
  SELECT d.deployment,
         (SELECT value FROM vars v WHERE v.deployment = d.deployment AND v.token = 'UPSTREAM') AS kv,
         (SELECT max(u.public_address) FROM cur_units u JOIN recipes r ON r.recipe = d.recipe
          WHERE u.deployment = d.deployment AND u.unit = r.required_apps[1] || '/0') AS st
  FROM deployments d)
SELECT deployment,
       CASE WHEN kv IS NOT NULL AND kv <> '' AND kv <> 'None' THEN kv
            WHEN st IS NOT NULL AND st <> '' AND st <> 'None' THEN st ELSE 'unresolved' END AS value,
       CASE WHEN kv IS NOT NULL AND kv <> '' AND kv <> 'None' THEN 'kv'
            WHEN st IS NOT NULL AND st <> '' AND st <> 'None' THEN 'status' ELSE 'default' END AS source
FROM cand
"""
RENDER = VARS + """,
tpl AS (SELECT DISTINCT file_id, deployment, body FROM yaml_files WHERE kind = 'template'),
binds AS (SELECT deployment, list({'t': token, 'v': value} ORDER BY token) AS b FROM vars
          WHERE value IS NOT NULL GROUP BY deployment),
rendered AS (
  SELECT t.file_id, t.deployment,
         CASE WHEN b.b IS NULL THEN t.body ELSE list_reduce(b.b, lambda acc, x:
           replace(replace(replace(replace(acc, '##' || x.t || '##', x.v), '{{' || x.t || '}}', x.v),
                   '{{ ' || x.t || ' }}', x.v), x.t, x.v), t.body) END AS rendered
  FROM tpl t LEFT JOIN binds b USING (deployment))
"""
RENDER_TEMPLATES_SQL = f"WITH {RENDER} SELECT file_id, deployment, rendered, to_base64(encode(rendered)) AS rendered_b64 FROM rendered"
UNRESOLVED_TEMPLATE_TOKENS_SQL = f"""
WITH {RENDER}
SELECT DISTINCT file_id, deployment, unnest(list_concat(
  regexp_extract_all(rendered, '##([A-Z0-9_]+)##', 1),
  regexp_extract_all(rendered, '\\{{\\{{([A-Z0-9_]+)\\}}\\}}', 1),
  regexp_extract_all(rendered, '\\{{\\{{ ([A-Z0-9_]+) \\}}\\}}', 1))) AS token
FROM rendered
"""
DEPLOYMENT_STEP_TIMELINE_SQL = """
WITH entered AS (
  SELECT deployment, step, max(entered_at) AS settings_at FROM step_settings WHERE step <> '_options' GROUP BY ALL),
results AS (
  SELECT deployment, split_part(kv_key, '.', 2) AS step, max(ts) AS result_at FROM kv_log
  WHERE op = 'set' AND regexp_full_match(kv_key, '[^.]*[.][^.]*[.][^.]*[.]result') AND split_part(kv_key, '.', 2) <> '_options'
  GROUP BY ALL)
SELECT coalesce(e.deployment, r.deployment) AS deployment, coalesce(e.step, r.step) AS step, settings_at, result_at,
       (epoch_us(result_at) - epoch_us(settings_at)) / 1e6 AS seconds
FROM entered e FULL JOIN results r ON e.deployment IS NOT DISTINCT FROM r.deployment AND e.step = r.step
"""
