, counts AS (
  SELECT 'history' AS layer, r.period AS _period, count(f.line_no) AS n
  FROM load_runs r LEFT JOIN fields f ON f.period = r.period AND f.delivery = r.delivery GROUP BY ALL
  UNION ALL SELECT 'snapshot', _period, count(*) FROM snapshot GROUP BY ALL
  UNION ALL SELECT 'current', _period, count(*) FROM bronze_current GROUP BY ALL
  UNION ALL SELECT 'curated', _period, count(*) FROM curated GROUP BY ALL
  UNION ALL SELECT 'dim_date', _period, count(*) FROM dim_date GROUP BY ALL
  UNION ALL SELECT 'dim_customer', _period, count(*) FROM dim_customer GROUP BY ALL
  UNION ALL SELECT 'dim_entity', _period, count(*) FROM dim_entity GROUP BY ALL
  UNION ALL SELECT 'dim_channel', _period, count(*) FROM dim_channel GROUP BY ALL
  UNION ALL SELECT 'fact', _period, count(*) FROM fact GROUP BY ALL
)
SELECT l.layer, p._period, coalesce(c.n, 0) AS rows
FROM periods p
CROSS JOIN (SELECT unnest(['history', 'snapshot', 'current', 'curated', 'dim_date', 'dim_customer',
                           'dim_entity', 'dim_channel', 'fact']) AS layer) l
LEFT JOIN counts c ON c.layer = l.layer AND c._period = p._period
