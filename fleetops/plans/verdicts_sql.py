"""Reference SQL (DuckDB dialect) for the action verdict and retry budget jobs."""

RESULTS = "res AS (SELECT DISTINCT * FROM action_results)"
LEADERS = RESULTS + """,
leaders AS (
  SELECT deployment, run_id, split_part(unit, '/', 1) AS application, unit FROM res
  WHERE action = 'is-leader' AND regexp_replace(stdout, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') = 'True')
"""
SELECT_LEADERS_SQL = f"WITH {LEADERS} SELECT * FROM leaders"
LEADER_ANOMALIES_SQL = f"""
WITH {LEADERS},
runs AS (SELECT run_id, max(deployment) AS deployment, min(split_part(unit, '/', 1)) AS application
         FROM res WHERE action = 'is-leader' GROUP BY run_id)
SELECT r.deployment, r.run_id, r.application, count(l.unit) AS n_leaders,
       coalesce(array_to_string(list_sort(list(l.unit) FILTER (WHERE l.unit IS NOT NULL)), ','), '') AS leaders
FROM runs r LEFT JOIN leaders l USING (run_id)
GROUP BY r.deployment, r.run_id, r.application HAVING count(l.unit) <> 1
"""
ACTION_VERDICTS_SQL = f"""
WITH {RESULTS}
SELECT run_id, max(deployment) AS deployment, count(*) AS n_results,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS n_failed,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') = 0 AS passed
FROM res WHERE action = 'smoke-test' GROUP BY run_id
"""
E2E = RESULTS + """,
e2e AS (
  SELECT *, coalesce(regexp_matches(test_name, '\\[(Disruptive|Flaky|Slow|Feature:.*)\\]'), false) AS skipped
  FROM res WHERE action = 'test'),
e2e_runs AS (
  SELECT run_id, max(deployment) AS deployment, count(*) FILTER (WHERE NOT skipped) AS n_counted,
         count(*) FILTER (WHERE NOT skipped AND status IS DISTINCT FROM 'completed') AS n_failed,
         count(*) FILTER (WHERE skipped) AS n_skipped, max(started_at) AS last_start
  FROM e2e GROUP BY run_id HAVING count(*) FILTER (WHERE NOT skipped) > 0)
"""
E2E_VERDICTS_SQL = f"""
WITH {E2E}
SELECT run_id, deployment, n_counted, n_failed, n_skipped, n_failed = 0 AS passed FROM e2e_runs
"""
TEST_FLAKINESS_SQL = f"""
WITH {RESULTS}
SELECT deployment, test_name, count(DISTINCT run_id) FILTER (WHERE status = 'completed') AS passed_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'failed') AS failed_runs
FROM res WHERE action = 'test' AND test_name IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT run_id) FILTER (WHERE status = 'completed') > 0
   AND count(DISTINCT run_id) FILTER (WHERE status = 'failed') > 0
"""
TEST_RUN_REPORT_SQL = f"""
WITH {E2E},
smoke AS (
  SELECT run_id, max(deployment) AS deployment, count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') = 0 AS passed,
         max(started_at) AS last_start
  FROM res WHERE action = 'smoke-test' GROUP BY run_id),
runs AS (
  SELECT run_id, deployment, passed, last_start, 'smoke' AS kind FROM smoke
  UNION ALL SELECT run_id, deployment, n_failed = 0, last_start, 'e2e' FROM e2e_runs)
SELECT deployment, count(*) FILTER (WHERE kind = 'smoke') AS smoke_runs,
       count(*) FILTER (WHERE kind = 'smoke' AND passed) AS smoke_passed,
       count(*) FILTER (WHERE kind = 'e2e') AS e2e_runs,
       count(*) FILTER (WHERE kind = 'e2e' AND passed) AS e2e_passed,
       arg_max(passed, (last_start, run_id)) AS last_passed
FROM runs GROUP BY deployment
"""
BUDGETS = """
att AS (
  SELECT DISTINCT attempt_id, deployment, session_id, task, attempt_at, ok FROM task_attempts
  WHERE task IN ('pkg-init', 'pod-wait', 'repo-init', 'repo-pod-wait')),
numbered AS (
  SELECT *, CASE task WHEN 'pkg-init' THEN 5 WHEN 'pod-wait' THEN 10 WHEN 'repo-init' THEN 30
                      WHEN 'repo-pod-wait' THEN 120 END AS budget,
         row_number() OVER (PARTITION BY deployment, session_id, task ORDER BY attempt_at, attempt_id) AS n
  FROM att),
hist AS (
  SELECT deployment, session_id, task, any_value(budget) AS budget,
         min(n) FILTER (WHERE ok AND n <= budget + 1) AS first_ok, count(*) AS cnt
  FROM numbered GROUP BY deployment, session_id, task),
outcomes AS (
  SELECT deployment, session_id, task, CAST(budget AS INTEGER) AS budget,
         CASE WHEN first_ok IS NOT NULL THEN 'succeeded' WHEN cnt >= budget + 1 THEN 'exhausted'
              ELSE 'pending' END AS outcome,
         CASE WHEN first_ok IS NOT NULL THEN first_ok WHEN cnt >= budget + 1 THEN budget + 1
              ELSE cnt END AS attempts
  FROM hist)
"""
RETRY_OUTCOMES_SQL = f"WITH {BUDGETS} SELECT * FROM outcomes"
ADDON_TASK_AUDIT_SQL = f"""
WITH {BUDGETS},
sessions AS (SELECT deployment, count(DISTINCT session_id) AS sessions FROM task_attempts GROUP BY deployment),
per_session AS (SELECT deployment, session_id, bool_and(outcome = 'succeeded') AS done FROM outcomes GROUP BY ALL)
SELECT s.deployment, s.sessions,
       coalesce((SELECT count(*) FROM outcomes o WHERE o.deployment = s.deployment AND outcome = 'succeeded'), 0) AS succeeded,
       coalesce((SELECT count(*) FROM outcomes o WHERE o.deployment = s.deployment AND outcome = 'exhausted'), 0) AS exhausted,
       coalesce((SELECT count(*) FROM outcomes o WHERE o.deployment = s.deployment AND outcome = 'pending'), 0) AS pending,
       coalesce((SELECT count(*) FROM per_session p WHERE p.deployment = s.deployment AND p.done), 0) AS complete_sessions
FROM sessions s
"""
ONCE_PER_SESSION_SQL = """
SELECT deployment, session_id, task, arg_min(attempt_at, (attempt_at, attempt_id)) AS done_at,
       arg_min(attempt_id, (attempt_at, attempt_id)) AS attempt_id
FROM (SELECT DISTINCT * FROM task_attempts) WHERE ok GROUP BY ALL
"""
ADDON_RETRY_PRESSURE_SQL = """
WITH attempts AS (
  SELECT *, row_number() OVER (PARTITION BY deployment, session_id, task ORDER BY attempt_at, attempt_id) AS no
  FROM (SELECT DISTINCT attempt_id, deployment, session_id, task, attempt_at, ok FROM task_attempts)),
needs AS (SELECT deployment, session_id, task, min(no) FILTER (WHERE ok) AS need FROM attempts GROUP BY ALL),
budgets(task, budget) AS (VALUES ('pkg-init', 5), ('pod-wait', 10), ('repo-init', 30), ('repo-pod-wait', 120)),
ranked AS (
  SELECT *, count(need) OVER (PARTITION BY task ORDER BY need NULLS FIRST) AS upto,
         count(need) OVER (PARTITION BY task) AS total FROM needs)
SELECT r.task, b.budget, count(*) AS histories, count(need) AS succeeded,
       CASE WHEN b.budget IS NOT NULL THEN count(*) FILTER (WHERE need > b.budget + 1) END AS over_budget,
       min(need) FILTER (WHERE 100 * upto >= 50 * total) AS p50, min(need) FILTER (WHERE 100 * upto >= 90 * total) AS p90,
       min(need) FILTER (WHERE 100 * upto >= 99 * total) AS p99, max(need) AS max_attempts
FROM ranked r LEFT JOIN budgets b ON r.task = b.task GROUP BY r.task, b.budget
"""
