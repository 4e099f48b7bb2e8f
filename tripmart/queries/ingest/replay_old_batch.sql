-- uses: feed_clean_trips, batch_trips
SELECT trip_id, latest.batch_no AS undone_batch_no,
    latest.pickup_date AS pickup_date_before, replayed.pickup_date AS pickup_date_after,
    latest.pickup_zone AS pickup_zone_before, replayed.pickup_zone AS pickup_zone_after,
    latest.revenue AS revenue_before, replayed.revenue AS revenue_after
FROM feed_clean_trips latest
JOIN batch_trips replayed USING (trip_id)
WHERE replayed.batch_no = (SELECT min(batch_no) FROM trip_feed) AND latest.batch_no > replayed.batch_no
