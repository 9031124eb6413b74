, content AS (
  SELECT period, delivery,
         concat_ws(chr(9), coalesce(TELF_CLIENTE,''), coalesce(FECHA,''), coalesce(HORA,''), coalesce(CLIENTE,''),
           coalesce(NOMBRE_CLIENTE,''), coalesce(RUC_ENTIDAD,''), coalesce(RUC,''), coalesce(ENTIDAD,''),
           coalesce(CANAL,''), coalesce(ESTADO,''), coalesce(USUARIO,''), coalesce(EJECUTIVO,''), coalesce(COD_PDV,''),
           coalesce(MONTO_OPERADOR,''), coalesce(MONTO_RP,''), coalesce(MONTO_RETAIL,''), coalesce(MONTO_TOTAL,''),
           coalesce(TOTAL,''), coalesce(OBSERVACION,'')) AS c
  FROM fields
), cnt AS (
  SELECT period, delivery, c, count(*) AS n FROM content GROUP BY ALL
), pairs AS (
  SELECT DISTINCT period, delivery FROM feed_files WHERE delivery > 1
), cmp AS (
  SELECT p.period, p.delivery, coalesce(a.n, 0) AS cur, coalesce(b.n, 0) AS prev
  FROM pairs p
  JOIN (SELECT period, delivery, c FROM cnt UNION SELECT period, delivery + 1, c FROM cnt) k
    ON k.period = p.period AND k.delivery = p.delivery
  LEFT JOIN cnt a ON a.period = p.period AND a.delivery = p.delivery AND a.c = k.c
  LEFT JOIN cnt b ON b.period = p.period AND b.delivery = p.delivery - 1 AND b.c = k.c
)
SELECT p.period AS _period, p.delivery, p.delivery - 1 AS previous,
       CAST(coalesce(sum(least(cur, prev)), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(cur - least(cur, prev)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(prev - least(cur, prev)), 0) AS BIGINT) AS removed
FROM pairs p LEFT JOIN cmp USING (period, delivery)
GROUP BY ALL
