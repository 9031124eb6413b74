SELECT _period, count(*) AS customers, count(*) FILTER (WHERE first = _period) AS new_customers,
       count(*) - count(*) FILTER (WHERE first = _period) AS returning
FROM (SELECT phone, _period, min(_period) OVER (PARTITION BY phone) AS first FROM dim_customer)
GROUP BY _period
