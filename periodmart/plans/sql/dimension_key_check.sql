, k AS (
  SELECT 'dim_date' AS dimension, _period, sk_date AS sk FROM dim_date
  UNION ALL SELECT 'dim_customer', _period, sk_customer FROM dim_customer
  UNION ALL SELECT 'dim_entity', _period, sk_entity FROM dim_entity
  UNION ALL SELECT 'dim_channel', _period, sk_channel FROM dim_channel
), s AS (
  SELECT dimension, _period, sum(n) AS members, count(*) AS distinct_keys, count(*) FILTER (WHERE n >= 2) AS shared_keys
  FROM (SELECT dimension, _period, sk, count(*) AS n FROM k GROUP BY ALL) GROUP BY ALL
)
SELECT p._period, dm.dimension,
       CAST(coalesce(s.members, 0) AS BIGINT) AS members, coalesce(s.distinct_keys, 0) AS distinct_keys,
       coalesce(s.shared_keys, 0) AS shared_keys
FROM (SELECT DISTINCT _period FROM curated) p
CROSS JOIN (SELECT unnest(['dim_date', 'dim_customer', 'dim_entity', 'dim_channel']) AS dimension) dm
LEFT JOIN s ON s._period = p._period AND s.dimension = dm.dimension
