"""Reference SQL (DuckDB dialect) for the status jobs, over views named like the tables.

Each statement states what the matching job returns, independently of how
the job computes it; the tests compare the two on the same tables.
"""

# Parseable snapshots, flattened units and machines, and the current
# document of every deployment.
BASE = """
snap AS (
  SELECT DISTINCT snapshot_id, deployment, taken_at, doc FROM status_snapshots
  WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
apps AS (
  SELECT snapshot_id, deployment, taken_at, unnest(map_keys(m)) AS application, unnest(map_values(m)) AS app
  FROM (SELECT *, json_transform(doc, '{"applications": "MAP(VARCHAR, JSON)"}').applications AS m FROM snap)
  WHERE m IS NOT NULL
),
app_units AS (
  SELECT *, json_transform(app, '{"units": "MAP(VARCHAR, JSON)"}').units AS um FROM apps
),
units AS (
  SELECT snapshot_id, deployment, taken_at, application, unit,
         CASE WHEN regexp_full_match(regexp_extract(unit, '([^/]*)$', 1), '[0-9]+')
              THEN try_cast(regexp_extract(unit, '([^/]*)$', 1) AS INTEGER) END AS unit_no,
         u -> 'workload-status' ->> 'current' AS workload_status,
         u -> 'agent-status' ->> 'current' AS agent_status,
         u ->> 'machine' AS machine,
         u ->> 'public-address' AS public_address
  FROM (
    SELECT snapshot_id, deployment, taken_at, application, unnest(map_keys(um)) AS unit, unnest(map_values(um)) AS u
    FROM app_units WHERE um IS NOT NULL AND cardinality(um) > 0
    UNION ALL
    SELECT snapshot_id, deployment, taken_at, application, NULL, NULL
    FROM app_units WHERE um IS NULL OR cardinality(um) = 0
  )
),
mach_raw AS (
  SELECT snapshot_id, deployment, taken_at, unnest(map_keys(mm)) AS machine, unnest(map_values(mm)) AS m
  FROM (SELECT *, json_transform(doc, '{"machines": "MAP(VARCHAR, JSON)"}').machines AS mm FROM snap)
  WHERE mm IS NOT NULL
),
mach_hw AS (
  SELECT *, m -> 'agent-status' ->> 'current' AS agent_status, m ->> 'hardware' AS hardware,
         string_split(m ->> 'hardware', ' ') AS pieces
  FROM mach_raw
),
machines AS (
  SELECT snapshot_id, deployment, taken_at, machine, agent_status, hardware,
         substr(list_filter(pieces, lambda p: starts_with(p, 'arch='))[-1], 6) AS arch,
         CASE WHEN regexp_full_match(substr(list_filter(pieces, lambda p: starts_with(p, 'cores='))[-1], 7), '-?[0-9]+')
              THEN try_cast(substr(list_filter(pieces, lambda p: starts_with(p, 'cores='))[-1], 7) AS BIGINT) END AS cores,
         substr(list_filter(pieces, lambda p: starts_with(p, 'mem='))[-1], 5) AS mem,
         substr(list_filter(pieces, lambda p: starts_with(p, 'availability-zone='))[-1], 19) AS availability_zone,
         contains(machine, '/') AS is_container
  FROM mach_hw
),
cur AS (
  SELECT deployment, snapshot_id, taken_at FROM (
    SELECT deployment, snapshot_id, taken_at,
           row_number() OVER (PARTITION BY deployment ORDER BY taken_at DESC, snapshot_id DESC) AS rn
    FROM snap) WHERE rn = 1
),
cur_units AS (SELECT u.* FROM units u JOIN cur USING (deployment, snapshot_id)),
cur_machines AS (SELECT m.* FROM machines m JOIN cur USING (deployment, snapshot_id)),
req AS (
  SELECT deployment, required_apps, unnest(required_apps) AS app,
         unnest(generate_series(1, len(required_apps))) AS pos
  FROM deployments JOIN recipes USING (recipe)
),
gate_agg AS (
  SELECT r.deployment, any_value(r.required_apps) AS required_apps,
         min(r.pos) FILTER (WHERE u.workload_status = 'error') AS e_pos,
         min(r.pos) FILTER (WHERE u.workload_status IS NULL OR u.workload_status <> 'active') AS w_pos
  FROM req r LEFT JOIN cur_units u ON u.deployment = r.deployment AND u.unit = r.app || '/0'
  GROUP BY r.deployment
),
gate AS (
  SELECT d.deployment,
         CASE WHEN g.e_pos IS NOT NULL THEN 'error' WHEN g.w_pos IS NOT NULL THEN 'waiting' ELSE 'ready' END AS verdict,
         CASE WHEN g.e_pos IS NOT NULL THEN g.required_apps[g.e_pos]
              WHEN g.w_pos IS NOT NULL THEN g.required_apps[g.w_pos] END AS blocker
  FROM deployments d LEFT JOIN gate_agg g USING (deployment)
)
"""


def _with(select: str) -> str:
    """Prefix a statement with the shared CTEs; a statement may start with more CTEs (", name AS (...)")."""
    return f"WITH {BASE} {select}"


STATUS_UNITS_SQL = _with("SELECT * FROM units")
STATUS_MACHINES_SQL = _with("SELECT * FROM machines")
SNAPSHOT_PARSE_ERRORS_SQL = """
SELECT DISTINCT snapshot_id, deployment, taken_at, CAST(coalesce(length(doc), 0) AS INTEGER) AS doc_length
FROM status_snapshots
WHERE NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END, false)
"""
CURRENT_UNIT_STATUS_SQL = _with("""
SELECT deployment, unit, application, workload_status, agent_status, machine, public_address, taken_at, snapshot_id
FROM (SELECT *, row_number() OVER (PARTITION BY deployment, unit ORDER BY taken_at DESC, snapshot_id DESC) AS rn
      FROM units WHERE unit IS NOT NULL) WHERE rn = 1
""")
READINESS_GATE_SQL = _with("SELECT deployment, verdict, blocker FROM gate")
APPLICATION_ROSTER_SQL = _with("""
SELECT deployment, application, array_to_string(list_sort(list(unit)), ',') AS units, count(*) AS n_units,
       arg_min_null(public_address, unit) AS address
FROM cur_units WHERE unit IS NOT NULL GROUP BY deployment, application
""")
PLACEMENT_ZONES_SQL = _with("""
SELECT c.deployment, coalesce(array_to_string(list_sort(z.zones), ', '), '') AS zones,
       list_min(z.zones) AS first_zone, coalesce(len(z.zones), 0) AS n_zones
FROM cur c LEFT JOIN (
  SELECT deployment, list(DISTINCT availability_zone) AS zones FROM cur_machines
  WHERE availability_zone IS NOT NULL AND availability_zone <> '' GROUP BY deployment) z USING (deployment)
""")
HARDWARE_INVENTORY_SQL = _with("""
SELECT arch, availability_zone, count(*) AS machines, sum(cores) AS cores, count(DISTINCT deployment) AS deployments
FROM cur_machines GROUP BY arch, availability_zone
""")
ADDRESS_CONFLICTS_SQL = _with("""
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deployment, unit ORDER BY taken_at DESC, snapshot_id DESC) rn
                 FROM units WHERE unit IS NOT NULL) WHERE rn = 1 AND public_address IS NOT NULL)
SELECT public_address AS address, count(DISTINCT deployment || ' ' || unit) AS n_units,
       array_to_string(list_sort(list(DISTINCT deployment || ' ' || unit)), ',') AS holders
FROM latest GROUP BY public_address HAVING count(DISTINCT deployment || ' ' || unit) >= 2
""")
STATUS_TRANSITIONS_SQL = _with("""
SELECT deployment, unit, snapshot_id, taken_at, workload_status FROM (
  SELECT *, row_number() OVER w AS rn, lag(workload_status) OVER w AS prev FROM units WHERE unit IS NOT NULL
  WINDOW w AS (PARTITION BY deployment, unit ORDER BY taken_at, snapshot_id))
WHERE rn = 1 OR prev IS DISTINCT FROM workload_status
""")
COLLAPSE_REPEATS_SQL = _with("""
SELECT deployment, machine, snapshot_id, taken_at, agent_status FROM (
  SELECT *, row_number() OVER w AS rn, lag(agent_status) OVER w AS prev FROM machines
  WINDOW w AS (PARTITION BY deployment, machine ORDER BY taken_at, snapshot_id))
WHERE rn = 1 OR prev IS DISTINCT FROM agent_status
""")
STATUS_CHURN_SQL = _with("""
, tr AS (
  SELECT deployment, unit, snapshot_id, taken_at, workload_status FROM (
    SELECT *, row_number() OVER w AS rn, lag(workload_status) OVER w AS prev FROM units WHERE unit IS NOT NULL
    WINDOW w AS (PARTITION BY deployment, unit ORDER BY taken_at, snapshot_id))
  WHERE rn = 1 OR prev IS DISTINCT FROM workload_status)
SELECT deployment, unit, count(*) - 1 AS n_changes,
       arg_min_null(workload_status, (taken_at, snapshot_id)) AS first_status,
       arg_max_null(workload_status, (taken_at, snapshot_id)) AS last_status
FROM tr GROUP BY deployment, unit
""")

# Verdict of every parseable snapshot, judged on its own document.
SNAPSHOT_VERDICTS = """
, snap_req AS (SELECT s.deployment, s.snapshot_id, s.taken_at, r.app, r.pos
               FROM snap s LEFT JOIN req r USING (deployment)),
snapv AS (
  SELECT sr.deployment, sr.snapshot_id, sr.taken_at,
         CASE WHEN count(*) FILTER (WHERE u.workload_status = 'error') > 0 THEN 'error'
              WHEN count(*) FILTER (WHERE sr.app IS NOT NULL
                                      AND (u.workload_status IS NULL OR u.workload_status <> 'active')) > 0
              THEN 'waiting' ELSE 'ready' END AS verdict
  FROM snap_req sr LEFT JOIN units u ON u.snapshot_id = sr.snapshot_id AND u.unit = sr.app || '/0'
  GROUP BY sr.deployment, sr.snapshot_id, sr.taken_at)
"""

TIME_TO_READY_SQL = _with(SNAPSHOT_VERDICTS + """
SELECT d.deployment, d.created_at, r.ready_at,
       (epoch_us(r.ready_at) - epoch_us(d.created_at)) / 1e6 AS seconds
FROM deployments d LEFT JOIN (
  SELECT deployment, min(taken_at) AS ready_at FROM snapv WHERE verdict = 'ready' GROUP BY deployment) r
USING (deployment)
""")
STUCK_DEPLOYMENTS_SQL = _with("""
, ref AS (SELECT max(taken_at) AS t FROM status_snapshots)
SELECT g.deployment, g.verdict, g.blocker, (epoch_us(ref.t) - epoch_us(d.created_at)) / 3.6e9 AS hours
FROM gate g JOIN deployments d USING (deployment), ref
WHERE g.verdict <> 'ready' AND (epoch_us(ref.t) - epoch_us(d.created_at)) / 3.6e9 > 24
""")
UNITS_ON_DOWN_MACHINES_SQL = _with("""
SELECT u.deployment, u.unit, u.machine,
       CASE WHEN own.agent_status = 'down' THEN u.machine
            WHEN host.agent_status = 'down' THEN split_part(u.machine, '/', 1) END AS down_machine
FROM cur_units u
LEFT JOIN cur_machines own ON own.snapshot_id = u.snapshot_id AND own.machine = u.machine
LEFT JOIN cur_machines host ON host.snapshot_id = u.snapshot_id AND host.machine = split_part(u.machine, '/', 1)
WHERE u.unit IS NOT NULL AND (own.agent_status = 'down' OR host.agent_status = 'down')
""")
FLEET_OVERVIEW_SQL = _with("""
SELECT d.recipe, d.provider_type, g.verdict, count(*) AS deployments
FROM deployments d JOIN gate g USING (deployment) GROUP BY ALL
""")
READINESS_TIMELINE_SQL = _with(SNAPSHOT_VERDICTS + """
, hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(taken_at)), date_trunc('hour', max(taken_at)),
                                INTERVAL 1 HOUR)) AS hour FROM status_snapshots),
dh AS (SELECT h.hour, d.deployment FROM hours h JOIN deployments d ON d.created_at < h.hour + INTERVAL 1 HOUR),
pick AS (
  SELECT dh.hour, dh.deployment,
         arg_max(v.verdict, (v.taken_at, v.snapshot_id)) FILTER (WHERE v.snapshot_id IS NOT NULL) AS verdict
  FROM dh LEFT JOIN snapv v ON v.deployment = dh.deployment AND v.taken_at < dh.hour + INTERVAL 1 HOUR
  GROUP BY dh.hour, dh.deployment)
SELECT hour, coalesce(verdict, 'waiting') AS verdict, count(*) AS deployments FROM pick GROUP BY ALL
""")
