"""Reference SQL (DuckDB dialect) for the whole jobs and the streaming reports."""

from .config_sql import RETENTION
from .inventory_sql import LISTING
from .settings_sql import VALUES
from .status_sql import BASE
from .telemetry_sql import PARSED
from .verdicts_sql import E2E

STATUS_REPORT_SQL = f"""
WITH {BASE}
SELECT deployment, verdict, blocker, CASE WHEN verdict = 'error' THEN 1 ELSE 0 END AS return_code,
       verdict = 'ready' AS is_complete,
       CASE WHEN verdict = 'ready' THEN 'Ready'
            ELSE upper(substr(verdict, 1, 1)) || substr(verdict, 2) || ': blocked by ' || coalesce(blocker, 'nothing')
       END AS message
FROM gate
"""
DEPLOYMENT_HEALTH_SUMMARY_SQL = f"""
WITH {BASE}, {LISTING}, {VALUES}, {E2E}, {PARSED}, {RETENTION}
SELECT d.deployment, g.verdict,
       (SELECT count(*) FROM missing m WHERE m.deployment = d.deployment) AS missing_resources,
       (SELECT count(*) FROM violations v WHERE v.deployment = d.deployment AND v.severity = 'error') AS setting_errors,
       (SELECT count(*) FROM e2e_runs e WHERE e.deployment = d.deployment AND e.n_failed > 0) AS failed_e2e_runs,
       (SELECT count(*) FROM parsed p WHERE p.deployment = d.deployment AND upper(p.level) = 'ERROR') AS error_lines,
       (SELECT count(*) FROM retention r WHERE r.deployment = d.deployment AND r.status = 'expired') AS expired_backups
FROM deployments d LEFT JOIN gate g USING (deployment)
"""
RECIPE_DEPLOY_PLAN_SQL = f"""
WITH {VALUES},
steps AS (
  SELECT DISTINCT deployment, step FROM (
    SELECT d.deployment, unnest(list_concat(list_transform(coalesce(r.inputs, []), lambda i: i.step),
                                            list_transform(coalesce(r.patches, []), lambda p: p.step))) AS step
    FROM deployments d JOIN recipes r USING (recipe))),
plan AS (
  SELECT s.deployment, s.step,
         (SELECT count(*) FROM violations v WHERE v.deployment = s.deployment AND v.step = s.step) AS n_violations,
         (SELECT count(*) FROM violations v WHERE v.deployment = s.deployment AND v.step = s.step
            AND v.severity = 'error') > 0 AS err,
         coalesce((SELECT string_agg(DISTINCT patch, ',' ORDER BY patch) FROM selected p
                   WHERE p.deployment = s.deployment AND p.step = s.step AND p.op = 'add'), '') AS patches_added,
         coalesce((SELECT string_agg(DISTINCT patch, ',' ORDER BY patch) FROM selected p
                   WHERE p.deployment = s.deployment AND p.step = s.step AND p.op = 'remove'), '') AS patches_removed
  FROM steps s)
SELECT deployment, step, n_violations, patches_added, patches_removed,
       CAST(CASE WHEN err THEN 1 ELSE 0 END AS INTEGER) AS return_code, NOT err AS is_complete,
       CASE WHEN err THEN 'Failed: ' || n_violations || ' setting violations'
            ELSE 'Planned: add [' || patches_added || '] remove [' || patches_removed || ']' END AS message
FROM plan
"""
AWAIT_READY_SQL = f"""
WITH {BASE}
SELECT deployment, 'machine' AS entity_kind, machine AS entity, min(taken_at) AS first_ready_at
FROM machines WHERE agent_status = 'started' GROUP BY ALL
UNION ALL
SELECT deployment, 'application', application, min(taken_at)
FROM units WHERE unit = application || '/0' AND workload_status = 'active' GROUP BY ALL
"""
READINESS_STREAM_SQL = f"WITH {BASE} SELECT deployment, verdict, blocker FROM gate"
