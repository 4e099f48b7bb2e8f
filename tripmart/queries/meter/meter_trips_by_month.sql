-- uses: meter_silver_merge
SELECT source_month, count(*) AS silver_rows,
    count(*) FILTER (strftime(pickup_date, '%Y-%m') <> source_month) AS other_month_trips,
    min(pickup_date) AS first_pickup_date, max(pickup_date) AS last_pickup_date
FROM meter_silver_merge
GROUP BY source_month
