SELECT CAST(row_number() OVER (ORDER BY list_name, pos) - 1 AS BIGINT) AS seq, field_name AS value FROM field_lists
