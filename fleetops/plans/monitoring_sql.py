"""Reference SQL (DuckDB dialect) for the scrape target relabelling jobs."""

from .state_sql import VARS

LABELS = VARS + """,
t AS (SELECT * FROM scrape_targets),
entries AS (SELECT target_id, unnest(labels) AS l, unnest(generate_series(1, len(labels))) AS idx FROM t),
last_labels AS (SELECT target_id, l.name AS name, arg_max_null(l.value, idx) AS value FROM entries GROUP BY ALL),
node_t AS (SELECT * FROM t WHERE job IN ('node', 'container')),
mapped AS (
  SELECT target_id, regexp_extract(name, '^__meta_kubernetes_node_label_(.+)$', 1) AS name, value
  FROM last_labels WHERE target_id IN (SELECT target_id FROM node_t)
    AND regexp_full_match(name, '__meta_kubernetes_node_label_(.+)')),
labelmap AS (
  SELECT * FROM mapped
  UNION ALL
  SELECT l.* FROM last_labels l WHERE l.target_id IN (SELECT target_id FROM node_t)
    AND NOT EXISTS (SELECT 1 FROM mapped m WHERE m.target_id = l.target_id AND m.name = l.name)),
lab AS (
  SELECT target_id, deployment, job,
         list_filter(labels, lambda x: x.name = '__address__')[-1].value AS address_label,
         list_filter(labels, lambda x: x.name = '__metrics_path__')[-1].value AS path_label,
         list_filter(labels, lambda x: x.name = '__meta_kubernetes_node_name')[-1].value AS node_name,
         coalesce(list_filter(labels, lambda x: x.name = '__meta_kubernetes_namespace')[-1].value, '') || ';' ||
         coalesce(list_filter(labels, lambda x: x.name = '__meta_kubernetes_service_name')[-1].value, '') || ';' ||
         coalesce(list_filter(labels, lambda x: x.name = '__meta_kubernetes_endpoint_port_name')[-1].value, '')
           AS keep_key
  FROM t),
kept AS (SELECT * FROM lab WHERE job = 'apiserver' AND keep_key = 'default;kubernetes;https'),
replaced AS (
  SELECT l.target_id, l.deployment, l.job, coalesce(v.value, l.address_label) AS address,
         CASE WHEN regexp_full_match(l.node_name, '(.+)')
              THEN '/api/v1/nodes/' || l.node_name || '/proxy/metrics'
                   || CASE WHEN l.job = 'container' THEN '/cadvisor' ELSE '' END
              ELSE l.path_label END AS metrics_path
  FROM lab l LEFT JOIN vars v ON v.deployment = l.deployment AND v.token = 'API_ENDPOINT'
  WHERE l.job IN ('node', 'container'))
"""
RELABEL_KEEP_SQL = f"WITH {LABELS} SELECT target_id, deployment FROM kept"
RELABEL_LABELMAP_SQL = f"WITH {LABELS} SELECT target_id, name, value FROM labelmap"
RELABEL_REPLACE_SQL = f"WITH {LABELS} SELECT target_id, address, metrics_path FROM replaced"
SCRAPE_TARGET_BUILD_SQL = f"""
WITH {LABELS}
SELECT k.target_id, k.deployment, k.job, k.address_label AS address, coalesce(k.path_label, '/metrics') AS metrics_path,
       coalesce((SELECT string_agg(name || '=' || value, ',' ORDER BY name) FROM last_labels x
                 WHERE x.target_id = k.target_id AND NOT starts_with(name, '__')), '') AS labels
FROM kept k
UNION ALL
SELECT r.target_id, r.deployment, r.job, r.address, coalesce(r.metrics_path, '/metrics'),
       coalesce((SELECT string_agg(name || '=' || value, ',' ORDER BY name) FROM labelmap x
                 WHERE x.target_id = r.target_id AND NOT starts_with(name, '__')), '')
FROM replaced r
"""
