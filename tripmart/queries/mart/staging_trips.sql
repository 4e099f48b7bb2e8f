-- uses: feed_clean_trips
SELECT trip_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
    try_cast(round_even(passenger_count, 0) AS INT) AS passenger_count,
    trip_distance, fare_amount, tip_amount, revenue, trip_minutes, pickup_date, is_peak
FROM feed_clean_trips
