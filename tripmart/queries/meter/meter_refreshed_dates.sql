-- uses: judged_meter_rows
SELECT load_no, pickup_date, count(DISTINCT trip_key) AS batch_trips,
    count(DISTINCT trip_key) FILTER (load_no = first_load_of_trip) AS new_trips,
    load_no > min(first_load_of_date) AS restated, (min(started_at_utc)::DATE - pickup_date)::INT AS days_late
FROM (
    SELECT *, min(load_no) OVER (PARTITION BY trip_key) AS first_load_of_trip,
        min(load_no) OVER (PARTITION BY pickup_date) AS first_load_of_date
    FROM judged_meter_rows JOIN meter_loads USING (source_file)
    WHERE breach IS NULL
)
GROUP BY load_no, pickup_date
