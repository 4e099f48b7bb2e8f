-- uses: judged_meter_rows
SELECT sha256(concat_ws('|', coalesce(vendorid::VARCHAR, '<null>'), tpep_pickup_datetime, tpep_dropoff_datetime,
                        pulocationid, dolocationid)) AS trip_id,
    source_record_id, source_file, source_month, started_at_utc AS ingested_at_utc,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    passenger_count, trip_distance, fare_amount, if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
    date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS trip_minutes,
    fare_amount + if(isfinite(tip_amount), tip_amount, 0) AS revenue,
    pickup_date, hour(pickup_datetime)::INT AS pickup_hour,
    (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19)::INT AS is_peak
FROM judged_meter_rows
JOIN meter_loads USING (source_file)
WHERE breach IS NULL
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY load_no DESC, source_record_id DESC) = 1
