SELECT trip_id, count(*) AS row_count, count(*) - 1 AS surplus_rows, count(DISTINCT batch_no) AS batch_count,
    min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
    count(DISTINCT [pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone, passenger_count, trip_distance,
                    fare_amount, tip_amount, payment_type, note]) AS version_count
FROM trip_feed
GROUP BY trip_id
HAVING count(*) > 1
