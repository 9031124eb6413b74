, per_file AS (
  SELECT file_id, count(*) AS n FROM feed_lines WHERE line_no > 1 AND line <> '' GROUP BY file_id
)
SELECT f.period AS _period, f.delivery, count(*) AS files, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS records,
       min(f.delivered_ts) AS first_arrival, max(f.delivered_ts) AS last_arrival,
       CAST(date_diff('day', CAST(strptime(f.period || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH,
                      CAST(max(f.delivered_ts) AS DATE)) AS INTEGER) AS days_after_close
FROM feed_files f LEFT JOIN per_file p USING (file_id)
GROUP BY f.period, f.delivery
