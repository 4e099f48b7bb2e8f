-- uses: judged_meter_rows
-- The size of the layers after each load whose file has rows.
SELECT this.load_no, this.started_at_utc, this.source_file,
    count(DISTINCT source_record_id) AS bronze_rows,
    count(DISTINCT trip_key) FILTER (breach IS NULL) AS silver_rows,
    count(DISTINCT (pickup_date, pulocationid)) FILTER (breach IS NULL) AS gold_rows,
    count(DISTINCT pickup_date) FILTER (breach IS NULL AND so_far.load_no = this.load_no) AS date_partitions_refreshed
FROM meter_loads this
JOIN meter_loads so_far ON so_far.load_no <= this.load_no
JOIN judged_meter_rows ON judged_meter_rows.source_file = so_far.source_file
WHERE this.source_file IN (SELECT source_file FROM meter_trips)
GROUP BY ALL
