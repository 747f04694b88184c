-- Every landed customer row with NULL lists defaulted to [] and the customer rules it breaks.
SELECT customer_id, coalesce(emails, []::VARCHAR[]) AS emails, coalesce(phone_numbers, []::VARCHAR[]) AS phone_numbers,
       _batch_id, errors, len(errors) = 0 AS valid
FROM (
    SELECT *, list_filter([
        CASE WHEN customer_id IS NULL THEN 'customer_id_missing' END,
        CASE WHEN len(list_filter(coalesce(emails, []::VARCHAR[]), lambda e: e IS NULL OR NOT regexp_full_match(
            e, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'))) > 0 THEN 'email_invalid' END
    ], lambda x: x IS NOT NULL) AS errors
    FROM customer_batches
)
