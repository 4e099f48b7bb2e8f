-- uses: distinct_meter_trips
SELECT pickup_location_id, date_trunc('hour', pickup) AS window_start, count(*) AS trips,
    avg(trip_minutes) AS avg_trip_minutes
FROM distinct_meter_trips
GROUP BY ALL
