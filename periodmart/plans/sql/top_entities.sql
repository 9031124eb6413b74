SELECT _period, tax_id, entity, events, amount_total FROM (
  SELECT f._period, e.tax_id, e.entity, count(*) AS events,
         CAST(sum(coalesce(f.amount_total, 0)) AS DECIMAL(28,2)) AS amount_total,
         row_number() OVER (PARTITION BY f._period ORDER BY count(*) DESC, e.tax_id ASC NULLS LAST, e.entity ASC NULLS LAST) AS rn
  FROM fact f LEFT JOIN dim_entity e ON f.sk_entity = e.sk_entity AND e._period = f._period
  GROUP BY f._period, e.tax_id, e.entity)
WHERE rn <= 50
