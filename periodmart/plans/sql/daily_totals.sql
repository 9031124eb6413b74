SELECT _period, event_date, count(*) AS events, CAST(sum(coalesce(amount_total, 0)) AS DECIMAL(28,2)) AS amount_total
FROM fact GROUP BY _period, event_date
