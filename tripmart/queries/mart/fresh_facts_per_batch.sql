-- uses: silver_after_each_batch
-- A full build after every batch. Totals are kept in whole millionths, so that rounding is exact.
SELECT as_of, pickup_date, pickup_zone, trips AS trip_count, round(revenue, 2)::DOUBLE AS total_revenue,
    (micromiles + trips * 5000) // (trips * 10000) / 100 AS avg_distance,
    (microseconds + trips * 300000) // (trips * 600000) / 100 AS avg_trip_minutes,
    (peak_trips * 20000 + trips) // (trips * 2) / 10000 AS peak_trip_share
FROM (
    SELECT as_of, pickup_date, pickup_zone, count(*) AS trips, sum(is_peak) AS peak_trips,
        sum(fare_amount::DECIMAL(30, 6) + coalesce(tip_amount, 0)::DECIMAL(30, 6)) AS revenue,
        sum((trip_distance::DECIMAL(30, 6) * 1000000)::HUGEINT) AS micromiles,
        sum(date_diff('microsecond', pickup_datetime, dropoff_datetime)) AS microseconds
    FROM silver_after_each_batch
    GROUP BY ALL
)
