-- uses: judged_meter_rows, layer_counts_per_load
WITH silver_after_each_load AS (
    SELECT this.load_no, so_far.started_at_utc = this.started_at_utc AS is_loaded, pickup_date, pulocationid,
        fare_amount::DECIMAL(30, 6) + if(isfinite(tip_amount), tip_amount, 0)::DECIMAL(30, 6) AS revenue
    FROM meter_loads this
    JOIN meter_loads so_far ON so_far.load_no <= this.load_no
    JOIN judged_meter_rows ON judged_meter_rows.source_file = so_far.source_file
    WHERE breach IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY this.load_no, trip_key ORDER BY so_far.load_no DESC, source_record_id DESC
    ) = 1
), gold_after_each_load AS (
    SELECT load_no, pickup_date, pulocationid, count_if(is_loaded) AS loaded, round(sum(revenue), 2) AS revenue
    FROM silver_after_each_load GROUP BY ALL
)
SELECT load_no, bronze_rows, silver_rows, gold_rows, check_rows, row_number() OVER (ORDER BY load_no) AS log_rows,
    loaded_trips, gold_dates, gold_revenue, 8::BIGINT AS quality_checks_passed, 8::BIGINT AS quality_checks_total
FROM (SELECT *, 8 * row_number() OVER (ORDER BY load_no) AS check_rows FROM layer_counts_per_load)
JOIN (
    SELECT load_no, sum(loaded)::BIGINT AS loaded_trips, count(DISTINCT pickup_date) AS gold_dates,
        sum(revenue)::DOUBLE AS gold_revenue
    FROM gold_after_each_load GROUP BY ALL
) USING (load_no)
