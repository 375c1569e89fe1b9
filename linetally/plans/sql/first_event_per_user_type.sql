WITH r AS (SELECT event_id, user_id, event_type, props,
  row_number() OVER (PARTITION BY user_id, event_type ORDER BY event_id, props NULLS FIRST) AS r FROM events)
SELECT event_id, user_id, event_type, props FROM r WHERE r = 1
