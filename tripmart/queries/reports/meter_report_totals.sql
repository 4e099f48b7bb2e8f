-- uses: meter_ingest_run
SELECT coalesce(pickup_month, 'total') AS period, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
    count(*) AS gold_rows, coalesce(sum(trip_count), 0)::BIGINT AS trips, coalesce(sum(total_revenue), 0) AS revenue,
    revenue / nullif(trips, 0) AS revenue_per_trip, sum(avg_distance * trip_count) / trips AS avg_distance,
    sum(peak_trip_share * trip_count) / trips AS peak_trip_share
FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS pickup_month FROM meter_ingest_run)
GROUP BY ROLLUP (pickup_month)
