-- uses: additive_gold
SELECT site_id, min(pickup_date) AS first_date, max(pickup_date) AS last_date, sum(rides)::BIGINT AS trips,
    sum(takings) AS revenue, revenue / nullif(trips, 0) AS revenue_per_trip,
    sum(miles) / nullif(trips, 0) AS avg_distance, sum(peak_rides) / nullif(trips, 0) AS peak_trip_share
FROM additive_gold
GROUP BY site_id
