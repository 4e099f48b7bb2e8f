-- Every feed row, typed, with the first validation rule that it breaks.
WITH parsed AS (
    SELECT *,
        list_transform([pickup_datetime, dropoff_datetime], lambda cell:
            CASE WHEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)? *')
                      AND NOT starts_with(trim(cell), '0000')
                 THEN try_cast(trim(cell) AS TIMESTAMP) END) AS times,
        list_transform([passenger_count, trip_distance, fare_amount, tip_amount], lambda cell:
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(cell AS DOUBLE))
                 THEN try_cast(cell AS DOUBLE) END) AS numbers
    FROM trip_feed
),
typed AS (
    SELECT row_no, batch_no, trip_id, times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
        pickup_zone, dropoff_zone, numbers[1] AS passenger_count, numbers[2] AS trip_distance,
        numbers[3] AS fare_amount, numbers[4] AS tip_amount, payment_type, note
    FROM parsed
)
SELECT *,
    CASE WHEN trip_id IS NULL OR regexp_full_match(trip_id, '[\t-\r\x{85}\p{Z}]*') THEN 'missing_id'
         WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'bad_time'
         WHEN pickup_zone IS NULL OR dropoff_zone IS NULL THEN 'missing_zone'
         WHEN dropoff_datetime <= pickup_datetime THEN 'bad_duration'
         WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
         WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'bad_fare'
         ELSE 'valid' END AS outcome
FROM typed
