-- uses: judged_feed_rows, feed_clean_trips
SELECT raw.row_no, raw.batch_no, raw.trip_id, if(outcome = 'valid', 'superseded', outcome) AS reason,
    kept.row_no AS kept_row_no
FROM judged_feed_rows raw
LEFT JOIN feed_clean_trips kept ON raw.trip_id = kept.trip_id
WHERE raw.row_no IS DISTINCT FROM kept.row_no
