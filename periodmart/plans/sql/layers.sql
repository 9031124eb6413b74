-- Every layer after all load runs, in DuckDB SQL over the three feed tables
-- (feed_files, feed_lines, load_runs).  Reference statements of the same
-- rules the Spark plans implement; used as test oracles.
hdr AS (
  SELECT file_id,
         starts_with(line, chr(65279)) AS has_bom,
         list_transform(string_split(line, chr(9)),
           lambda x: upper(replace(regexp_replace(regexp_replace(x, '^' || chr(65279), ''),
                                             '^\s+|\s+$', '', 'g'), ' ', '_'))) AS names
  FROM feed_lines WHERE line_no = 1
),
cat AS (
  SELECT f.file_id, f.path, f.period, f.delivery, f.delivered_ts,
         coalesce(len(h.names), 0) AS n_fields, h.names, coalesce(h.has_bom, false) AS has_bom,
         CASE WHEN list_contains(h.names, 'RUC') THEN 'RUC'
              WHEN list_contains(h.names, 'RUC_ENTIDAD') THEN 'RUC_ENTIDAD' END AS tax_src
  FROM feed_files f LEFT JOIN hdr h USING (file_id)
),
recs AS (
  SELECT c.file_id, c.path, c.period, c.delivery, c.delivered_ts, c.tax_src, l.line_no,
         string_split(l.line, chr(9)) AS v, c.names, c.n_fields
  FROM feed_lines l JOIN cat c USING (file_id)
  WHERE l.line_no > 1 AND l.line <> ''
),
fields AS (
  SELECT file_id, path, period, delivery, delivered_ts, tax_src, line_no,
    sha256(array_to_string(list_transform(list_resize(v, n_fields, ''),
                                          lambda x: CASE WHEN x = '""' THEN '' ELSE x END), '||')) AS _record_hash,
    CASE WHEN v[list_position(names, 'TELF_CLIENTE')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'TELF_CLIENTE')] END AS TELF_CLIENTE,
    CASE WHEN v[list_position(names, 'FECHA')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'FECHA')] END AS FECHA,
    CASE WHEN v[list_position(names, 'HORA')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'HORA')] END AS HORA,
    CASE WHEN v[list_position(names, 'CLIENTE')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'CLIENTE')] END AS CLIENTE,
    CASE WHEN v[list_position(names, 'NOMBRE_CLIENTE')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'NOMBRE_CLIENTE')] END AS NOMBRE_CLIENTE,
    CASE WHEN v[list_position(names, 'RUC_ENTIDAD')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'RUC_ENTIDAD')] END AS RUC_ENTIDAD,
    CASE WHEN v[list_position(names, 'RUC')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'RUC')] END AS RUC,
    CASE WHEN v[list_position(names, 'ENTIDAD')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'ENTIDAD')] END AS ENTIDAD,
    CASE WHEN v[list_position(names, 'CANAL')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'CANAL')] END AS CANAL,
    CASE WHEN v[list_position(names, 'ESTADO')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'ESTADO')] END AS ESTADO,
    CASE WHEN v[list_position(names, 'USUARIO')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'USUARIO')] END AS USUARIO,
    CASE WHEN v[list_position(names, 'EJECUTIVO')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'EJECUTIVO')] END AS EJECUTIVO,
    CASE WHEN v[list_position(names, 'COD_PDV')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'COD_PDV')] END AS COD_PDV,
    CASE WHEN v[list_position(names, 'MONTO_OPERADOR')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'MONTO_OPERADOR')] END AS MONTO_OPERADOR,
    CASE WHEN v[list_position(names, 'MONTO_RP')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'MONTO_RP')] END AS MONTO_RP,
    CASE WHEN v[list_position(names, 'MONTO_RETAIL')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'MONTO_RETAIL')] END AS MONTO_RETAIL,
    CASE WHEN v[list_position(names, 'MONTO_TOTAL')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'MONTO_TOTAL')] END AS MONTO_TOTAL,
    CASE WHEN v[list_position(names, 'TOTAL')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'TOTAL')] END AS TOTAL,
    CASE WHEN v[list_position(names, 'OBSERVACION')] IN ('', '""') THEN NULL ELSE v[list_position(names, 'OBSERVACION')] END AS OBSERVACION
  FROM recs
),
last_run AS (
  SELECT period, max(run_id) AS run_id, arg_max(delivery, run_id) AS delivery, arg_max(run_ts, run_id) AS run_ts
  FROM load_runs GROUP BY period
),
snapshot AS (
  SELECT r.period AS _period, r.path AS _source_file, lr.run_ts AS _ingestion_ts,
         CASE WHEN r.FECHA ~ '^[0-9]{2}/[0-9]{2}/[0-9]{4}$' THEN CAST(try_strptime(r.FECHA, '%d/%m/%Y') AS DATE) END AS _event_date,
         CASE WHEN r.FECHA ~ '^[0-9]{2}/[0-9]{2}/[0-9]{4}$' AND r.HORA ~ '^[0-9]{2}:[0-9]{2}$'
              THEN try_strptime(r.FECHA || ' ' || r.HORA, '%d/%m/%Y %H:%M') END AS _event_ts,
         r._record_hash, r.TELF_CLIENTE, r.FECHA, r.HORA, r.CLIENTE, r.NOMBRE_CLIENTE, r.RUC_ENTIDAD, r.RUC,
         r.ENTIDAD, r.CANAL, r.ESTADO, r.USUARIO, r.EJECUTIVO, r.COD_PDV, r.MONTO_OPERADOR, r.MONTO_RP,
         r.MONTO_RETAIL, r.MONTO_TOTAL, r.TOTAL, r.OBSERVACION, r.tax_src, lr.run_id
  FROM fields r JOIN last_run lr ON r.period = lr.period AND r.delivery = lr.delivery
),
bronze_current AS (
  SELECT * FROM snapshot
  QUALIFY row_number() OVER (PARTITION BY TELF_CLIENTE, _event_date, _period
                             ORDER BY _event_ts DESC NULLS LAST, _record_hash DESC, _source_file ASC) = 1
),
typed0 AS (
  SELECT _period, _source_file, _ingestion_ts, _record_hash,
         _event_date AS event_date, _event_ts AS event_ts,
         regexp_replace(TELF_CLIENTE, '[^0-9]', '', 'g') AS d,
         regexp_replace(CASE tax_src WHEN 'RUC' THEN RUC WHEN 'RUC_ENTIDAD' THEN RUC_ENTIDAD END, '[^0-9]', '', 'g') AS tax_id,
         trim(MONTO_TOTAL, ' ') AS m_total, trim(MONTO_OPERADOR, ' ') AS m_operator, trim(MONTO_RP, ' ') AS m_rp,
         trim(MONTO_RETAIL, ' ') AS m_retail, trim(TOTAL, ' ') AS m_tot,
         trim(ENTIDAD, ' ') AS entity, trim(CANAL, ' ') AS channel, trim(ESTADO, ' ') AS status,
         trim(USUARIO, ' ') AS user_name, trim(EJECUTIVO, ' ') AS agent,
         trim(NOMBRE_CLIENTE, ' ') AS customer_name, trim(CLIENTE, ' ') AS customer
  FROM bronze_current
),
typed1 AS (
  SELECT *,
    CASE WHEN length(d) = 11 AND starts_with(d, '51') THEN substr(d, 3, 9) ELSE d END AS phone
  FROM typed0
),
typed AS (
  SELECT _period, _source_file, _ingestion_ts, _record_hash, event_date, event_ts, phone, tax_id,
    CASE WHEN replace(m_total, ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN TRY_CAST(replace(m_total, ',', '.') AS DECIMAL(18,2)) END AS amount_total,
    CASE WHEN replace(m_operator, ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN TRY_CAST(replace(m_operator, ',', '.') AS DECIMAL(18,2)) END AS amount_operator,
    CASE WHEN replace(m_rp, ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN TRY_CAST(replace(m_rp, ',', '.') AS DECIMAL(18,2)) END AS amount_rp,
    CASE WHEN replace(m_retail, ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN TRY_CAST(replace(m_retail, ',', '.') AS DECIMAL(18,2)) END AS amount_retail,
    CASE WHEN replace(m_tot, ',', '.') ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN TRY_CAST(replace(m_tot, ',', '.') AS DECIMAL(18,2)) END AS total,
    entity, channel, status, user_name, agent, customer_name, customer,
    (phone IS NOT NULL AND phone <> '') AS dq_phone_present,
    CASE WHEN phone IS NULL THEN NULL ELSE length(phone) = 9 END AS dq_phone_length,
    (event_date IS NOT NULL) AS dq_date_valid,
    (phone IS NOT NULL AND phone <> '' AND event_date IS NOT NULL) AS dq_key_ok,
    CASE WHEN phone IS NULL THEN NULL
         ELSE CAST((phone <> '') AS INTEGER) + CAST((length(phone) = 9) AS INTEGER) + CAST((event_date IS NOT NULL) AS INTEGER) END AS dq_score
  FROM typed1
),
curated AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY phone, event_date, _period
                             ORDER BY event_ts DESC NULLS LAST, _record_hash DESC, _source_file ASC) = 1
),
fact AS (
  SELECT
    sha256(concat_ws('||', coalesce(phone, ''), coalesce(strftime(event_date, '%Y-%m-%d'), ''),
                     coalesce(strftime(event_ts, '%Y-%m-%d %H:%M:%S'), ''), _period)) AS fact_id,
    sha256(coalesce(strftime(event_date, '%Y-%m-%d'), '')) AS sk_date,
    sha256(coalesce(phone, '')) AS sk_customer,
    sha256(coalesce(tax_id, '') || '||' || coalesce(entity, '')) AS sk_entity,
    sha256(coalesce(channel, '')) AS sk_channel,
    event_date, phone, event_ts, amount_total, amount_operator, amount_rp, amount_retail, total,
    1 AS event_count, _record_hash, _source_file, _ingestion_ts, _period
  FROM curated
),
dim_date AS (
  SELECT event_date, sha256(strftime(event_date, '%Y-%m-%d')) AS sk_date,
         CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
         CAST(day(event_date) AS INTEGER) AS day, strftime(event_date, '%Y-%m') AS year_month,
         strftime(event_date, '%a') AS weekday, CAST(weekofyear(event_date) AS INTEGER) AS iso_week, _period
  FROM (SELECT DISTINCT event_date, _period FROM curated WHERE event_date IS NOT NULL)
),
dim_customer AS (
  SELECT phone, sha256(phone) AS sk_customer, _period
  FROM (SELECT DISTINCT phone, _period FROM curated WHERE phone IS NOT NULL AND phone <> '')
),
dim_entity AS (
  SELECT tax_id, entity, sha256(coalesce(tax_id, '') || '||' || coalesce(entity, '')) AS sk_entity, _period
  FROM (SELECT DISTINCT nullif(tax_id, '') AS tax_id, nullif(entity, '') AS entity, _period FROM curated)
),
dim_channel AS (
  SELECT channel, sha256(coalesce(channel, '')) AS sk_channel, _period
  FROM (SELECT DISTINCT nullif(channel, '') AS channel, _period FROM curated)
),
periods AS (
  SELECT DISTINCT period AS _period FROM load_runs
)
