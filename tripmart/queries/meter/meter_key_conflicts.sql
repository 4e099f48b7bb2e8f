-- uses: judged_meter_rows
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    count(DISTINCT details) AS record_count, count(DISTINCT details) FILTER (breach IS NULL) AS valid_records,
    count(DISTINCT source_file) AS file_count,
    min(fare_amount) FILTER (isfinite(fare_amount)) AS min_fare,
    max(fare_amount) FILTER (isfinite(fare_amount)) AS max_fare
FROM (
    SELECT *, (passenger_count, trip_distance, store_and_fwd_flag, payment_type, fare_amount, tip_amount, tolls_amount,
               total_amount) AS details
    FROM judged_meter_rows
)
GROUP BY ALL
HAVING record_count > 1
