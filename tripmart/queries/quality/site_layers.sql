-- One row per site, with everything that the checks observe in its two layers.
WITH silver AS (
    SELECT site_id, count(*) AS silver_rows, sum(revenue) FILTER (isfinite(revenue)) AS silver_revenue,
        count(*) - count(trip_id) AS null_trip_ids, count(*) - count(pickup_datetime) AS null_pickup_times,
        count(*) - count(pickup_zone) AS null_pickup_zones, count(*) - count(dropoff_zone) AS null_dropoff_zones,
        count(*) - count(pickup_zone || dropoff_zone) AS incomplete_rows,
        count(*) FILTER (trip_distance <= 0) AS bad_distances, count(*) FILTER (trip_minutes <= 0) AS bad_durations,
        count(*) FILTER (trip_distance > 0 AND NOT isnan(trip_distance)) AS good_distances,
        count(*) FILTER (trip_minutes > 0 AND NOT isnan(trip_minutes)) AS good_durations,
        count(*) FILTER (copy_no > 1) AS surplus_trips, count(*) FILTER (copy_no = 2) AS repeated_ids,
        count(trip_id) FILTER (copy_no = 2) AS repeated_non_null_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY site_id, trip_id) AS copy_no FROM stored_trips)
    GROUP BY site_id
),
gold AS (
    SELECT site_id, count(*) AS gold_rows, sum(trip_count)::BIGINT AS gold_trips,
        sum(total_revenue) FILTER (isfinite(total_revenue)) AS gold_revenue,
        count(*) - count(pickup_date) AS null_dates, count(*) - count(pickup_zone) AS null_zones,
        count(*) - count(trip_count) AS null_counts, count(*) FILTER (trip_count < 0) AS negative_counts,
        sum(5 - len(list_filter([trip_count, total_revenue, avg_distance, avg_trip_minutes, peak_trip_share],
                                lambda cell: isfinite(cell))))::BIGINT AS nonfinite_cells,
        count(*) FILTER (copy_no > 1) AS surplus_keys, count(*) FILTER (copy_no = 2) AS repeated_keys
    FROM (SELECT *, row_number() OVER (PARTITION BY site_id, pickup_date, pickup_zone) AS copy_no FROM stored_metrics)
    GROUP BY site_id
)
SELECT coalesce(COLUMNS(*), 0)
FROM (SELECT * FROM (SELECT site_id FROM sites) LEFT JOIN silver USING (site_id) LEFT JOIN gold USING (site_id))
