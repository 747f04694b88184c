-- Sales landed more than 7 days after they happened, with the lag in whole seconds (rounded down).
SELECT id, datetime, _ingestion_ts,
       CAST(floor((epoch_us(_ingestion_ts) - epoch_us(datetime)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM headers
WHERE datetime IS NOT NULL AND epoch_us(_ingestion_ts) - epoch_us(datetime) > CAST(7 AS BIGINT) * 86400 * 1000000
