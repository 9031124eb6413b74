, one AS (
  SELECT period, delivery, coalesce(TELF_CLIENTE, '') AS TELF_CLIENTE, coalesce(FECHA, '') AS FECHA,
         coalesce(HORA, '') AS HORA, coalesce(CLIENTE, '') AS CLIENTE, any_value(MONTO_TOTAL) AS amount_text
  FROM fields GROUP BY ALL HAVING count(*) = 1
), typed_one AS (
  SELECT *, CASE WHEN replace(trim(amount_text, ' '), ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'
                 THEN TRY_CAST(replace(trim(amount_text, ' '), ',', '.') AS DECIMAL(18,2)) END AS amount
  FROM one
)
SELECT c.period AS _period, c.delivery, c.delivery - 1 AS previous,
       nullif(c.TELF_CLIENTE, '') AS TELF_CLIENTE, nullif(c.FECHA, '') AS FECHA, nullif(c.HORA, '') AS HORA,
       nullif(c.CLIENTE, '') AS CLIENTE, p.amount AS previous_amount, c.amount AS amount,
       CAST(coalesce(c.amount, 0) - coalesce(p.amount, 0) AS DECIMAL(19,2)) AS difference
FROM typed_one c JOIN typed_one p
  ON p.period = c.period AND p.delivery = c.delivery - 1 AND p.TELF_CLIENTE = c.TELF_CLIENTE
 AND p.FECHA = c.FECHA AND p.HORA = c.HORA AND p.CLIENTE = c.CLIENTE
WHERE c.amount IS DISTINCT FROM p.amount
