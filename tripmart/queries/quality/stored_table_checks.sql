-- uses: site_layers
SELECT *
FROM (
    SELECT site_id,
        unnest(['silver_nonempty', 'trip_id_complete', 'trip_id_unique', 'positive_distance', 'positive_duration',
                'locations_complete', 'gold_grain_unique']) AS check_name,
        unnest([silver_rows, null_trip_ids, repeated_ids, bad_distances, bad_durations, incomplete_rows, repeated_keys])
            AS observed
    FROM site_layers
)
WHERE (observed = 0) = (check_name = 'silver_nonempty')
