-- uses: batch_trips
-- A full copy of Silver for every batch, as it stood after that batch.
SELECT as_of, batch_trips.*
FROM (SELECT DISTINCT batch_no AS as_of FROM trip_feed)
JOIN batch_trips ON batch_no <= as_of
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY as_of, trip_id)
