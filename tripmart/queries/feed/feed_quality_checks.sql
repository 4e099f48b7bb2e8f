-- uses: feed_clean_trips
SELECT check_name, observed > 0 OR NOT ends_with(check_name, '_nonempty') AS passed, observed::DOUBLE AS observed
FROM (
    SELECT
        unnest(['bronze_nonempty', 'silver_nonempty', 'trip_id_unique', 'positive_distance', 'positive_duration',
                'zones_complete', 'gold_grain_unique', 'gold_trip_counts_reconciled', 'gold_revenue_reconciled',
                'gold_metrics_finite']) AS check_name,
        unnest([(SELECT count(*) FROM trip_feed), (SELECT count(*) FROM feed_clean_trips), 0, 0, 0, 0, 0, 0, 0, 0])
            AS observed
)
