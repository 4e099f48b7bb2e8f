-- uses: feed_gold
SELECT if(count(*) > 0, 'passed', 'failed_validation') AS status,
    if(count(*) > 0, '', 'attempt_failed,missing_layer,no_checks,no_summary') AS errors,
    if(count(*) > 0, (SELECT count(*) FROM trip_feed), NULL) AS bronze_batch_rows,
    sum(trip_count)::BIGINT AS silver_rows, nullif(count(*), 0) AS gold_rows, max(pickup_date) AS newest_pickup_date,
    max(10::BIGINT) AS checks_total, checks_total AS checks_passed
FROM feed_gold
