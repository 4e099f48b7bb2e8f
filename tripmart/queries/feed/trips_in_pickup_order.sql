-- uses: feed_clean_trips
SELECT trip_id, pickup_datetime, pickup_date,
    row_number() OVER (ORDER BY pickup_datetime, trip_id) AS position,
    row_number() OVER (PARTITION BY pickup_date ORDER BY pickup_datetime, trip_id) AS day_position
FROM feed_clean_trips
