-- uses: batch_trips
SELECT batch_no,
    CASE WHEN days_late IS NULL OR days_late <= 0 THEN 'on_time' WHEN days_late <= 7 THEN 'days_1_7'
         WHEN days_late <= 31 THEN 'days_8_31' WHEN days_late <= 62 THEN 'days_32_62' ELSE 'over_62' END AS band,
    count(*) FILTER (is_new) AS new_trips, count(*) FILTER (NOT is_new) AS matched_trips, sum(revenue) AS revenue
FROM (
    SELECT batch_no, revenue, batch_no = min(batch_no) OVER (PARTITION BY trip_id) AS is_new,
        (SELECT max(pickup_date) FROM batch_trips WHERE batch_no < this.batch_no) - pickup_date AS days_late
    FROM batch_trips this
)
GROUP BY ALL
