-- uses: mart_incremental_build, mart_full_build
SELECT pickup_date, pickup_zone,
    CASE WHEN served.trip_count IS NULL THEN 'missing' WHEN actual.trip_count IS NULL THEN 'orphaned'
         ELSE 'outdated' END AS finding,
    served.trip_count AS mart_trips, actual.trip_count AS true_trips,
    served.total_revenue AS mart_revenue, actual.total_revenue AS true_revenue
FROM mart_incremental_build served
FULL JOIN mart_full_build actual USING (pickup_date, pickup_zone)
WHERE served IS DISTINCT FROM actual
