-- uses: batch_trips, silver_before_each_batch
SELECT new.trip_id, new.batch_no, old.batch_no AS previous_batch_no,
    concat_ws(',',
        if(new.dropoff_datetime <> old.dropoff_datetime, 'dropoff_datetime', NULL),
        if(new.dropoff_zone <> old.dropoff_zone, 'dropoff_zone', NULL),
        if(new.fare_amount <> old.fare_amount, 'fare_amount', NULL),
        if(new.passenger_count IS DISTINCT FROM old.passenger_count, 'passenger_count', NULL),
        if(new.pickup_datetime <> old.pickup_datetime, 'pickup_datetime', NULL),
        if(new.pickup_zone <> old.pickup_zone, 'pickup_zone', NULL),
        if(new.tip_amount IS DISTINCT FROM old.tip_amount, 'tip_amount', NULL),
        if(new.trip_distance <> old.trip_distance, 'trip_distance', NULL)) AS changed_columns,
    old.pickup_date AS old_pickup_date, new.pickup_date AS new_pickup_date,
    old.revenue AS old_revenue, new.revenue AS new_revenue
FROM batch_trips new
JOIN silver_before_each_batch old ON new.batch_no = old.as_of AND new.trip_id = old.trip_id
WHERE changed_columns <> ''
