WITH silver AS (
    SELECT {'site_id': site_id, 'pickup_date': pickup_date, 'pickup_zone': pickup_zone} AS grain, count(*) AS trips,
        sum(revenue) FILTER (isfinite(revenue)) AS revenue
    FROM stored_trips GROUP BY ALL
),
gold AS (
    SELECT {'site_id': site_id, 'pickup_date': pickup_date, 'pickup_zone': pickup_zone} AS grain, count(*) AS copies,
        sum(trip_count)::BIGINT AS trips, sum(total_revenue) FILTER (isfinite(total_revenue)) AS revenue
    FROM stored_metrics GROUP BY ALL
),
compared AS (
    SELECT unnest(grain), coalesce(silver.trips, 0) AS silver_trips, coalesce(copies, 0) AS gold_rows,
        coalesce(gold.trips, 0) AS gold_trips, coalesce(silver.revenue, 0) AS silver_revenue,
        coalesce(gold.revenue, 0) AS gold_revenue
    FROM silver FULL JOIN gold USING (grain)
)
SELECT site_id, pickup_date, pickup_zone,
    CASE WHEN gold_rows = 0 THEN 'missing_in_gold'
         WHEN silver_trips = 0 THEN 'missing_in_silver'
         WHEN gold_rows > 1 THEN 'duplicated'
         WHEN gold_trips <> silver_trips THEN 'count_differs'
         WHEN abs(gold_revenue - silver_revenue) > 1e-8 * greatest(1, abs(gold_revenue), abs(silver_revenue))
             THEN 'revenue_differs' END AS finding,
    silver_trips, gold_rows, gold_trips, silver_revenue, gold_revenue
FROM compared
WHERE finding IS NOT NULL
