-- uses: judged_meter_rows
SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, pickup_date,
    date_diff('microsecond', pickup, dropoff) / 6e7 AS trip_minutes
FROM judged_meter_rows
WHERE breach IS NULL
