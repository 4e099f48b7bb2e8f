-- uses: batch_trips, silver_before_each_batch, silver_after_each_batch
SELECT batch_no, pickup_date, count(*) FILTER (role = 'incoming') AS incoming_trips,
    count(*) FILTER (role = 'replaced') AS replaced_trips, count(*) FILTER (role = 'after') AS trips_after
FROM (
    SELECT batch_no, pickup_date, 'incoming' AS role FROM batch_trips
    UNION ALL
    SELECT as_of, pickup_date, 'replaced' FROM silver_before_each_batch old
    SEMI JOIN batch_trips new ON new.batch_no = old.as_of AND new.trip_id = old.trip_id
    UNION ALL
    SELECT as_of, pickup_date, 'after' FROM silver_after_each_batch
)
GROUP BY batch_no, pickup_date
HAVING incoming_trips + replaced_trips > 0
