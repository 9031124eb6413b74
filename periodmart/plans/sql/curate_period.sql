SELECT _period, _source_file, _ingestion_ts, _record_hash, event_date, event_ts, phone, tax_id,
       amount_total, amount_operator, amount_rp, amount_retail, total, entity, channel, status, user_name,
       agent, customer_name, customer, dq_phone_present, dq_phone_length, dq_date_valid, dq_key_ok, dq_score
FROM curated
