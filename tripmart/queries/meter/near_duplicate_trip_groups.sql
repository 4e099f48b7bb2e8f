-- uses: distinct_meter_trips
-- Brute force: list every linked pair, and follow the links from every trip.
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff) AS id FROM distinct_meter_trips
),
links AS MATERIALIZED (
    SELECT one.id, other.id AS other_id
    FROM trips one
    JOIN trips other USING (pickup_location_id, dropoff_location_id)
    WHERE one.vendorid IS NOT DISTINCT FROM other.vendorid AND one.id <> other.id
        AND abs(epoch_us(one.pickup) - epoch_us(other.pickup)) <= 5000000
        AND abs(epoch_us(one.dropoff) - epoch_us(other.dropoff)) <= 5000000
),
reached AS (
    SELECT id, id AS other_id FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT vendorid, pickup_location_id AS pulocationid, dropoff_location_id AS dolocationid,
    arg_min(pickup, id) AS first_pickup, arg_min(dropoff, id) AS first_dropoff, max(pickup) AS last_pickup,
    count(*) AS trips
FROM trips
JOIN (SELECT id, min(other_id) AS group_id FROM reached GROUP BY id) USING (id)
GROUP BY vendorid, pickup_location_id, dropoff_location_id, group_id
