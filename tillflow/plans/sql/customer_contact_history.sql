-- One row per period of unchanged contact lists per customer over accepted customer batches.
deliveries AS (
    SELECT customer_id, emails, phone_numbers, _ingestion_ts, batch_label, _batch_id,
           lag(emails) OVER w AS previous_emails, lag(phone_numbers) OVER w AS previous_phones,
           row_number() OVER w AS n
    FROM customer_batches
    WHERE _batch_id IN (SELECT _batch_id FROM customer_checks WHERE null_keys = 0 AND repeated_keys = 0)
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_label, _batch_id)
),
starts AS (
    SELECT * FROM deliveries
    WHERE n = 1 OR previous_emails IS DISTINCT FROM emails OR previous_phones IS DISTINCT FROM phone_numbers
)
SELECT customer_id, emails, phone_numbers, _ingestion_ts AS valid_from,
       lead(_ingestion_ts) OVER p AS valid_to, lead(_ingestion_ts) OVER p IS NULL AS is_current
FROM starts
WINDOW p AS (PARTITION BY customer_id ORDER BY batch_label, _batch_id)
