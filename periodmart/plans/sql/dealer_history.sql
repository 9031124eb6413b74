, e AS (SELECT tax_id, nullif(entity, '') AS name, _period, coalesce(strftime(event_date, '%Y-%m'), _period) AS month,
  coalesce(amount_total, 0) AS amount FROM curated WHERE tax_id <> ''),
counts AS (SELECT tax_id, _period, name, count(*) AS n FROM e WHERE name IS NOT NULL GROUP BY tax_id, _period, name),
best AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY tax_id, _period ORDER BY n DESC, name) = 1),
starts AS (SELECT * FROM (SELECT *, lag(name) OVER (PARTITION BY tax_id ORDER BY _period) AS old FROM best) WHERE old IS DISTINCT FROM name),
spans AS (SELECT tax_id, name, _period AS valid_from, lead(_period) OVER w AS next, row_number() OVER w AS n FROM starts WINDOW w AS (PARTITION BY tax_id ORDER BY _period))
SELECT s.tax_id, s.name, valid_from, strftime(CAST(next || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS valid_to,
  count(e.tax_id) AS events, coalesce(sum(amount), 0) AS amount_total
FROM spans s LEFT JOIN e ON e.tax_id = s.tax_id AND (month >= valid_from OR n = 1) AND (next IS NULL OR month < next)
GROUP BY s.tax_id, s.name, valid_from, next
