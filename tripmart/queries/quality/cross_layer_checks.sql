-- uses: site_layers
SELECT site_id, result[1] AS check_name, result[2] AS observed
FROM (
    SELECT site_id, unnest([
        ('silver_nonempty', silver_rows::DOUBLE, silver_rows = 0),
        ('trip_id_unique', surplus_trips, surplus_trips > 0),
        ('positive_distance', bad_distances, good_distances < silver_rows),
        ('positive_duration', bad_durations, good_durations < silver_rows),
        ('zones_complete', null_pickup_zones + null_dropoff_zones, incomplete_rows > 0),
        ('gold_grain_unique', surplus_keys, surplus_keys > 0),
        ('gold_trip_counts_reconciled', gold_trips - silver_rows, gold_trips <> silver_rows),
        ('gold_metrics_finite', nonfinite_cells, nonfinite_cells > 0),
        ('gold_revenue_reconciled', round(gold_revenue - silver_revenue, 6),
            abs(gold_revenue - silver_revenue) > 1e-8 * greatest(1, abs(gold_revenue), abs(silver_revenue)))
    ]) AS result
    FROM site_layers
)
WHERE result[3]
