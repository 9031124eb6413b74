SELECT _period, strftime(event_date, '%Y-%m') AS event_month,
       CAST((CAST(substr(_period, 1, 4) AS INTEGER) * 12 + CAST(substr(_period, 6, 2) AS INTEGER))
          - (year(event_date) * 12 + month(event_date)) AS INTEGER) AS months_late,
       count(*) AS rows
FROM curated
WHERE event_date IS NOT NULL AND strftime(event_date, '%Y-%m') <> _period
GROUP BY ALL
