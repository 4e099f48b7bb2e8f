-- uses: judged_feed_rows
-- Each batch's own trips, with their features.
SELECT trip_id, * EXCLUDE (trip_id, outcome),
    date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS trip_minutes,
    fare_amount + coalesce(tip_amount, 0) AS revenue,
    pickup_datetime::DATE AS pickup_date,
    hour(pickup_datetime)::INT AS pickup_hour,
    (hour(pickup_datetime) BETWEEN 7 AND 9 OR hour(pickup_datetime) BETWEEN 16 AND 19)::INT AS is_peak
FROM judged_feed_rows
WHERE outcome = 'valid'
QUALIFY row_no = max(row_no) OVER (PARTITION BY batch_no, trip_id)
