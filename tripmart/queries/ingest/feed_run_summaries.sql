-- uses: affected_dates, silver_after_each_batch
SELECT batch_no, if(trips IS NULL, 'failed', 'success') AS status, raw_rows AS bronze_batch_rows,
    trips AS valid_unique_trips, raw_rows - trips AS filtered_or_duplicate_rows, trips - replaced AS new_trip_ids,
    replaced AS existing_trip_ids_matched, silver_rows, gold_rows, dates AS date_partitions_refreshed,
    labels AS affected_dates
FROM (SELECT batch_no, count(*) AS raw_rows FROM trip_feed GROUP BY ALL)
LEFT JOIN (
    SELECT batch_no, sum(incoming_trips)::BIGINT AS trips, sum(replaced_trips)::BIGINT AS replaced, count(*) AS dates,
        string_agg(pickup_date::VARCHAR, ',' ORDER BY pickup_date) AS labels
    FROM affected_dates GROUP BY ALL
) USING (batch_no)
LEFT JOIN (
    SELECT as_of, count(*) AS silver_rows, count(DISTINCT (pickup_date, pickup_zone)) AS gold_rows
    FROM silver_after_each_batch GROUP BY ALL
) ON as_of = batch_no AND trips IS NOT NULL
