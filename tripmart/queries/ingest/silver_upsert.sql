-- uses: feed_clean_trips, silver_before_each_batch
SELECT new.trip_id,
    CASE WHEN new.batch_no < last_batch THEN 'kept'
         WHEN old.trip_id IS NULL THEN 'inserted' ELSE 'matched' END AS action,
    new.row_no, new.pickup_datetime, new.pickup_date,
    if(action = 'matched', old.pickup_date, NULL) AS previous_pickup_date,
    new.pickup_zone, new.fare_amount, new.tip_amount, new.revenue
FROM (SELECT *, (SELECT max(batch_no) FROM trip_feed) AS last_batch FROM feed_clean_trips) new
LEFT JOIN silver_before_each_batch old ON old.as_of = new.batch_no AND old.trip_id = new.trip_id
