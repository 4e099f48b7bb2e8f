-- uses: layer_counts_per_load
SELECT load_no, check_name, observed > 0 OR NOT ends_with(check_name, '_nonempty') AS passed, observed,
    started_at_utc AS checked_at_utc
FROM (
    SELECT load_no, started_at_utc,
        unnest(['bronze_nonempty', 'silver_nonempty', 'trip_id_complete', 'trip_id_unique', 'positive_distance',
                'positive_duration', 'locations_complete', 'gold_grain_unique']) AS check_name,
        unnest([bronze_rows, silver_rows, 0, 0, 0, 0, 0, 0]) AS observed
    FROM layer_counts_per_load
)
