-- uses: additive_gold
SELECT if(grouping(pickup_date) = 1, 'total', 'day') AS grain, pickup_date, coalesce(sum(rides), 0)::BIGINT AS trips,
    sum(peak_rides) / nullif(trips, 0) AS peak_trip_share
FROM additive_gold
GROUP BY ROLLUP (pickup_date)
