WITH fl AS (SELECT list_name, pos, lower(field_name) AS name FROM field_lists),
layouts AS (SELECT DISTINCT list_name FROM fl),
rl AS (SELECT 'rule' AS object_kind, CAST(rule_id AS VARCHAR) AS object_name, list_name, field_name FROM filter_rules
  UNION ALL SELECT 'key_set', CAST(key_set_id AS VARCHAR), list_name, field_name FROM key_sets),
found AS (
  SELECT 'layout' AS object_kind, list_name AS object_name, 'repeated_name' AS problem, name AS detail
  FROM fl GROUP BY list_name, name HAVING count(DISTINCT pos) > 1
  UNION ALL
  SELECT object_kind, object_name, 'unknown_layout', list_name FROM rl WHERE list_name NOT IN (SELECT list_name FROM layouts)
  UNION ALL
  SELECT object_kind, object_name, 'unknown_field', field_name FROM rl
  WHERE list_name IN (SELECT list_name FROM layouts)
    AND NOT EXISTS (SELECT 1 FROM fl WHERE fl.list_name = rl.list_name AND fl.name = lower(rl.field_name))
  UNION ALL
  SELECT 'rule', CAST(rule_id AS VARCHAR), 'mixed_rule', NULL FROM filter_rules
  GROUP BY rule_id HAVING count(DISTINCT mode) > 1 OR count(DISTINCT list_name) > 1
)
SELECT DISTINCT object_kind, object_name, problem, detail FROM found
