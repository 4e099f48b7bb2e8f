-- uses: distinct_meter_trips
WITH days AS (SELECT pickup_location_id, pickup_date, count(*) AS trips FROM distinct_meter_trips GROUP BY ALL)
SELECT pickup_location_id, this.pickup_date, this.trips,
    sum(if(this.pickup_date - other.pickup_date < 7, other.trips, 0))::BIGINT AS week_trips,
    sum(other.trips)::BIGINT - week_trips AS previous_week_trips,
    week_trips / nullif(previous_week_trips, 0) AS week_ratio
FROM days this
JOIN days other USING (pickup_location_id)
WHERE this.pickup_date - other.pickup_date BETWEEN 0 AND 13
GROUP BY pickup_location_id, this.pickup_date, this.trips
