SELECT path, period AS _period, delivery, count(*) AS rows, count(DISTINCT _record_hash) AS distinct_hashes
FROM fields GROUP BY ALL
