SELECT CAST(row_number() OVER (ORDER BY n_nationkey) - 1 AS BIGINT) AS seq, n_name AS value FROM nation
