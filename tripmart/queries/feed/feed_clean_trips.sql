-- uses: batch_trips
SELECT * FROM batch_trips QUALIFY batch_no = max(batch_no) OVER (PARTITION BY trip_id)
