SELECT 'channel' AS level, f._period, c.channel, count(*) AS events, CAST(sum(coalesce(f.amount_total, 0)) AS DECIMAL(28,2)) AS amount_total
FROM fact f LEFT JOIN dim_channel c ON f.sk_channel = c.sk_channel AND c._period = f._period
GROUP BY f._period, c.channel
UNION ALL
SELECT 'period', _period, NULL, count(*), CAST(sum(coalesce(amount_total, 0)) AS DECIMAL(28,2)) FROM fact GROUP BY _period
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(coalesce(amount_total, 0)) AS DECIMAL(28,2)) FROM fact HAVING count(*) > 0
