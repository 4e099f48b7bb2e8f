-- uses: batch_trips
SELECT trip_id, count(*) = 1 AS is_new
FROM batch_trips
GROUP BY trip_id
HAVING max(batch_no) = (SELECT max(batch_no) FROM trip_feed)
