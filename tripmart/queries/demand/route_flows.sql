-- uses: feed_clean_trips
WITH routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips, sum(revenue) AS revenue, median(trip_minutes) AS median_minutes
    FROM feed_clean_trips GROUP BY ALL
)
SELECT there.*, coalesce(back.trips, 0) AS return_trips,
    (rank() OVER (PARTITION BY there.pickup_zone ORDER BY there.trips DESC))::INT AS origin_rank
FROM routes there
LEFT JOIN routes back ON back.pickup_zone = there.dropoff_zone AND back.dropoff_zone = there.pickup_zone
