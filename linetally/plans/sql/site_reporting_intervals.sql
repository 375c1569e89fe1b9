WITH m AS (SELECT DISTINCT topic_name, part_no, msg_offset, try(decode(msg_key)) AS site_key, produced_at FROM feed_messages),
i AS (SELECT site_key, epoch_us(produced_at) - lag(epoch_us(produced_at)) OVER (PARTITION BY site_key ORDER BY produced_at) AS us FROM m WHERE site_key IS NOT NULL)
SELECT site_key, count(*) AS n_messages, quantile_disc(us, 0.5) AS median_us, max(us) AS longest_us FROM i GROUP BY site_key
