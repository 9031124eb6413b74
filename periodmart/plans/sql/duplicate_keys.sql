SELECT _period, phone, event_date, repeats FROM (
  SELECT _period, phone, event_date, count(*) AS repeats,
         row_number() OVER (PARTITION BY _period ORDER BY count(*) DESC, phone ASC NULLS LAST, event_date ASC NULLS LAST) AS rn
  FROM typed GROUP BY _period, phone, event_date HAVING count(*) > 1)
WHERE rn <= 100
