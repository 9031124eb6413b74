SELECT _period, tax_id, count(*) AS events, CAST(sum(coalesce(amount_total, 0)) AS DECIMAL(28,2)) AS amount_total,
       count(DISTINCT nullif(phone, '')) AS customers,
       round(100.0 * count(*) FILTER (WHERE dq_key_ok) / count(*), 2) AS key_ok_pct,
       round(100.0 * count(*) FILTER (WHERE event_date IS NOT NULL AND strftime(event_date, '%Y-%m') <> _period) / count(*), 2) AS late_pct
FROM curated WHERE tax_id IS NOT NULL AND tax_id <> ''
GROUP BY _period, tax_id
