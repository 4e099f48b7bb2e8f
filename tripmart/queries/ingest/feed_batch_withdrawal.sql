-- uses: batch_trips
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) = 2 AS is_withdrawn FROM batch_trips),
silver AS (FROM ranked WHERE NOT is_withdrawn QUALIFY batch_no = max(batch_no) OVER (PARTITION BY trip_id)),
gold AS (SELECT pickup_date, pickup_zone, count(*) AS trips FROM silver GROUP BY ALL)
SELECT trip_id,
    CASE WHEN silver.batch_no > ranked.batch_no THEN 'kept'
         WHEN silver.batch_no < ranked.batch_no THEN 'restored' ELSE 'deleted' END AS action,
    ranked.pickup_date AS withdrawn_date, ranked.pickup_zone AS withdrawn_zone, coalesce(trips, 0) AS gold_trips_left,
    silver.pickup_datetime, silver.pickup_zone, silver.revenue
FROM ranked
LEFT JOIN gold USING (pickup_date, pickup_zone)
LEFT JOIN silver USING (trip_id)
WHERE ranked.is_withdrawn
