SELECT customer_id, array_to_string(emails, '|') AS emails, array_to_string(phone_numbers, '|') AS phone_numbers,
       emails IS NULL AS emails_null, phone_numbers IS NULL AS phones_null, _ingestion_ts, _batch_id
FROM customers
