SELECT 'count: ' || coalesce(event_type, 'null') || ' : ' || count(*) AS line FROM events GROUP BY event_type
