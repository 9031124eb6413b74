SELECT f._period, f.event_date, c.channel, count(*) AS events, CAST(sum(coalesce(f.amount_total, 0)) AS DECIMAL(28,2)) AS amount_total
FROM fact f LEFT JOIN dim_channel c ON f.sk_channel = c.sk_channel AND c._period = f._period
GROUP BY ALL
