SELECT site_id, pickup_date, pickup_zone, count(*) AS row_count, count(*) - 1 AS surplus_rows,
    coalesce(sum(trip_count), 0)::BIGINT AS trips
FROM stored_metrics
GROUP BY ALL
HAVING count(*) > 1
