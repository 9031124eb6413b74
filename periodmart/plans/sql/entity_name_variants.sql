SELECT _period, tax_id, list_sort(list(DISTINCT entity)) AS names, count(*) AS rows
FROM curated
WHERE tax_id IS NOT NULL AND tax_id <> '' AND entity IS NOT NULL AND entity <> ''
GROUP BY _period, tax_id HAVING count(DISTINCT entity) >= 2
