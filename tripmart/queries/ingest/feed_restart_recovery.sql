-- uses: feed_clean_trips
SELECT pickup_date, count(*) AS silver_rows, sum(revenue) AS silver_revenue, count(DISTINCT pickup_zone) AS gold_rows,
    count(*) AS gold_trips, sum(revenue) AS gold_revenue
FROM feed_clean_trips
GROUP BY ALL
