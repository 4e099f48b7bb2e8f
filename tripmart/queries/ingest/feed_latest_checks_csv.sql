-- uses: batch_trips, silver_after_each_batch
-- Each batch shows the results of the last batch up to it that has a valid trip.
SELECT batch_no, position::INT AS position, check_name, true AS passed,
    CASE position WHEN 1 THEN raw_rows WHEN 2 THEN silver_rows ELSE 0 END::DOUBLE AS observed
FROM (SELECT DISTINCT batch_no FROM trip_feed)
ASOF JOIN (SELECT DISTINCT batch_no AS as_of FROM batch_trips) ON batch_no >= as_of
JOIN (SELECT batch_no AS as_of, count(*) AS raw_rows FROM trip_feed GROUP BY ALL) USING (as_of)
JOIN (SELECT as_of, count(*) AS silver_rows FROM silver_after_each_batch GROUP BY ALL) USING (as_of),
unnest([
    'bronze_nonempty', 'silver_nonempty', 'trip_id_unique', 'positive_distance', 'positive_duration', 'zones_complete',
    'gold_grain_unique', 'gold_trip_counts_reconciled', 'gold_revenue_reconciled', 'gold_metrics_finite'
]) WITH ORDINALITY AS checks(check_name, position)
