-- uses: meter_bronze_merge, meter_silver_merge, meter_ingest_run
-- One pass must give the layers that the loads give one by one.
SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, count(source_record_id) AS bronze_rows,
    count(revenue) AS silver_rows, coalesce(sum(revenue), 0) AS silver_revenue, count(trip_count) AS gold_rows,
    coalesce(sum(trip_count), 0)::BIGINT AS gold_trips, coalesce(sum(total_revenue), 0) AS gold_revenue
FROM (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, source_record_id FROM meter_bronze_merge
    UNION ALL BY NAME SELECT pickup_date, revenue FROM meter_silver_merge
    UNION ALL BY NAME SELECT pickup_date, trip_count, total_revenue FROM meter_ingest_run
)
GROUP BY ALL
