-- uses: silver_before_each_batch, silver_after_each_batch
SELECT as_of AS batch_no, pickup_date, pickup_zone, old.trips AS trips_before, coalesce(new.trips, 0) AS trips_after,
    old.revenue AS revenue_before, coalesce(new.revenue, 0) AS revenue_after
FROM (
    SELECT as_of, pickup_date, pickup_zone, count(*) AS trips, sum(revenue) AS revenue
    FROM silver_before_each_batch GROUP BY ALL
) old
LEFT JOIN (
    SELECT as_of, pickup_date, pickup_zone, count(*) AS trips, sum(revenue) AS revenue
    FROM silver_after_each_batch GROUP BY ALL
) new USING (as_of, pickup_date, pickup_zone)
WHERE trips_before <> trips_after OR abs(revenue_after - revenue_before) > 0.0001
