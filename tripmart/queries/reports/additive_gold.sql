-- Stored Gold with its means turned back into totals, and 0 for null or non-finite cells.
SELECT site_id, pickup_date, pickup_zone, coalesce(trip_count, 0) AS rides,
    if(isfinite(total_revenue), total_revenue, 0) AS takings,
    if(isfinite(avg_distance), avg_distance, 0) * rides AS miles,
    if(isfinite(peak_trip_share), peak_trip_share, 0) * rides AS peak_rides
FROM stored_metrics
