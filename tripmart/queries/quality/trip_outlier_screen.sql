-- uses: feed_clean_trips
SELECT trip_id, measure, pickup_zone, observed,
    quantile_disc(observed, 0.5) OVER (PARTITION BY pickup_zone, measure) AS zone_median
FROM feed_clean_trips
UNPIVOT (observed FOR measure IN (trip_distance, fare_amount, trip_minutes))
QUALIFY zone_median > 0 AND observed > 16 * zone_median
