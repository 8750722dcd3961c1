"""Reference SQL (DuckDB dialect) for the recipe settings jobs."""

from .status_sql import READINESS_GATE_SQL

VALUES = """
latest_set AS (
  SELECT deployment, step, key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY deployment, step, key ORDER BY entered_at DESC, setting_id DESC) AS rn
    FROM step_settings) WHERE rn = 1),
inputs AS (
  SELECT d.deployment, d.recipe, d.provider_type, r.inputs AS all_inputs, unnest(r.inputs) AS i
  FROM deployments d JOIN recipes r USING (recipe)),
vals AS (
  SELECT x.deployment, x.recipe, x.provider_type, x.i.step AS step, x.i.key AS key, x.i.type AS type,
         x.i.choices AS choices, x.i.max_length AS max_length,
         len(list_filter(x.all_inputs, lambda y: y.step = x.i.step AND coalesce(y.required, false))) > 0 AS required,
         CASE WHEN l.deployment IS NOT NULL THEN l.value ELSE x.i.default_value END AS value
  FROM inputs x LEFT JOIN latest_set l ON l.deployment = x.deployment AND l.step = x.i.step AND l.key = x.i.key),
rules AS (
  SELECT d.deployment, d.provider_type, r.inputs, unnest(r.patches) AS p
  FROM deployments d JOIN recipes r USING (recipe)),
selected AS (
  SELECT DISTINCT x.deployment, x.p.step AS step, x.p.op AS op, x.p.patch AS patch
  FROM rules x LEFT JOIN latest_set l ON l.deployment = x.deployment AND l.step = x.p.step AND l.key = x.p.key
  WHERE CASE WHEN x.p.key = 'provider' THEN x.provider_type = x.p.value
             ELSE (CASE WHEN l.deployment IS NOT NULL THEN l.value
                        ELSE (list_filter(x.inputs, lambda y: y.step = x.p.step AND y.key = x.p.key)[1]).default_value
                   END) = x.p.value END),
violations AS (
  SELECT deployment, 'not_a_choice' AS rule, step, key, 'error' AS severity, value FROM vals
  WHERE type = 'choice' AND NOT (value IS NULL OR value = '' OR value = 'None') AND choices IS NOT NULL
    AND NOT list_contains(choices, value)
  UNION ALL
  SELECT deployment, 'missing_required', step, key, 'error', value FROM vals
  WHERE required AND (value IS NULL OR value = '' OR value = 'None')
  UNION ALL
  SELECT deployment, 'too_long', step, key, 'error', value FROM vals
  WHERE max_length IS NOT NULL AND length(value) > max_length
  UNION ALL
  SELECT d.deployment, 'cloud_not_allowed', NULL, NULL, 'error', d.provider_type
  FROM deployments d JOIN recipes r USING (recipe)
  WHERE r.clouds IS NOT NULL AND NOT list_contains(r.clouds, d.provider_type)
  UNION ALL
  SELECT l.deployment, 'option_not_listed', l.step, l.key, 'warning', l.value
  FROM latest_set l JOIN deployments d USING (deployment) JOIN recipes r USING (recipe)
  WHERE l.step = '_options' AND r.options_whitelist IS NOT NULL
    AND NOT list_contains(
      list_transform(r.options_whitelist, lambda w: w.application || chr(31) || w.option),
      (CASE WHEN contains(l.key, '.') THEN split_part(l.key, '.', 1) ELSE l.key END) || chr(31) ||
      (CASE WHEN contains(l.key, '.') THEN substr(l.key, strpos(l.key, '.') + 1) END)) IS NOT false)
"""

SELECT_PATCHES_SQL = f"WITH {VALUES} SELECT * FROM selected"
VALIDATE_SETTINGS_SQL = f"WITH {VALUES} SELECT * FROM violations"
SETTINGS_DISTRIBUTION_SQL = f"""
WITH {VALUES}
SELECT recipe, step, key, value, count(*) AS deployments FROM vals GROUP BY ALL
"""

FAILURE_FACTORS_SQL = f"""
WITH {VALUES.rstrip().rstrip(",")},
choices AS (
  SELECT deployment, step || '.' || key || coalesce('=' || value, '') AS c FROM vals WHERE type = 'choice'
  UNION SELECT deployment, 'provider=' || provider_type FROM deployments),
judged AS (SELECT d.deployment, d.recipe, g.verdict = 'error' AS bad FROM deployments d JOIN ({READINESS_GATE_SQL}) g USING (deployment)),
sets AS (
  SELECT deployment, c AS choice_a, NULL AS choice_b FROM choices
  UNION ALL SELECT x.deployment, x.c, y.c FROM choices x JOIN choices y ON x.deployment = y.deployment AND x.c < y.c),
recipe_rates AS (SELECT recipe, avg(bad::int) AS rate FROM judged GROUP BY recipe)
SELECT recipe, choice_a, choice_b, count(*) AS deployments, count(*) FILTER (bad) AS failed, avg(bad::int) AS failure_rate,
       avg(bad::int) / nullif(any_value(rate), 0) AS lift
FROM sets JOIN judged USING (deployment) JOIN recipe_rates USING (recipe) GROUP BY recipe, choice_a, choice_b
"""
