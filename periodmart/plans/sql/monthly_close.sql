SELECT lr.period AS _period, lr.run_id, lr.delivery,
  coalesce((SELECT count(*) FROM snapshot s WHERE s._period = lr.period), 0) AS raw_rows,
  coalesce((SELECT count(*) FROM curated c WHERE c._period = lr.period), 0) AS curated_rows,
  coalesce((SELECT count(*) FROM fact f WHERE f._period = lr.period), 0) AS fact_rows,
  CAST(coalesce((SELECT sum(coalesce(amount_total, 0)) FROM fact f WHERE f._period = lr.period), 0) AS DECIMAL(28,2)) AS amount_total,
  (SELECT round(100.0 * count(*) FILTER (WHERE dq_key_ok) / count(*), 2) FROM curated c WHERE c._period = lr.period) AS key_ok_pct
FROM last_run lr
