-- uses: distinct_meter_trips
SELECT pickup_location_id, isodow(pickup)::INT AS weekday, hour(pickup)::INT AS pickup_hour,
    (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19)::INT AS is_peak, count(*) AS trips,
    avg(trip_minutes) AS avg_trip_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS location_share
FROM distinct_meter_trips
GROUP BY pickup_location_id, weekday, pickup_hour
