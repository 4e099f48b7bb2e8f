-- uses: distinct_meter_trips
SELECT pickup_location_id, (row_number() OVER (ORDER BY count(*) DESC, pickup_location_id))::INT AS position,
    count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share
FROM distinct_meter_trips
GROUP BY pickup_location_id
QUALIFY position <= 10
