, dated AS (
  SELECT period AS _period,
         CASE WHEN FECHA ~ '^[0-9]{2}/[0-9]{2}/[0-9]{4}$' THEN CAST(try_strptime(FECHA, '%d/%m/%Y') AS DATE) END AS event_date
  FROM fields
)
SELECT _period, event_date, count(*) AS records
FROM dated
WHERE event_date IS NOT NULL AND event_date < CAST(strptime(_period || '-01', '%Y-%m-%d') AS DATE)
GROUP BY ALL
