-- uses: feed_clean_trips
-- Gold rebuilt in full, which every way of maintaining it must end with.
SELECT pickup_date, pickup_zone, count(*) AS trip_count, sum(revenue) AS total_revenue,
    avg(trip_distance) AS avg_distance, avg(trip_minutes) AS avg_trip_minutes, avg(is_peak) AS peak_trip_share
FROM feed_clean_trips
GROUP BY ALL
