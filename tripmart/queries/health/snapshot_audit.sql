-- uses: site_layers, latest_valid_summaries
SELECT * REPLACE (coalesce(errors, 'missing_layer') AS errors)
FROM (SELECT site_id FROM sites)
LEFT JOIN (
    SELECT site_id, found.silver_rows, found.gold_rows, null_trip_ids, null_pickup_times, null_pickup_zones,
        null_dropoff_zones, surplus_trips AS duplicate_trip_ids, surplus_keys AS duplicate_gold_keys,
        if(null_counts = 0, gold_trips, NULL) AS gold_trip_count_sum,
        concat_ws(',',
            if(null_counts > 0 OR negative_counts > 0, 'bad_gold_counts', NULL),
            if(surplus_trips > 0 OR surplus_keys > 0, 'duplicate_keys', NULL),
            if(negative_counts = 0 AND gold_trip_count_sum <> found.silver_rows, 'gold_total_mismatch', NULL),
            if(null_trip_ids > 0 OR null_pickup_times > 0 OR incomplete_rows > 0, 'key_nulls', NULL),
            if(claimed.silver_rows <> found.silver_rows OR claimed.gold_rows <> found.gold_rows, 'snapshot_drift', NULL)
        ) AS errors
    FROM site_layers found
    LEFT JOIN latest_valid_summaries claimed USING (site_id)
    WHERE found.silver_rows > 0 AND found.gold_rows > 0
) USING (site_id)
