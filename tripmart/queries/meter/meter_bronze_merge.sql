-- uses: judged_meter_rows
SELECT source_record_id, load_no, source_file, source_month, started_at_utc AS ingested_at_utc,
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
FROM judged_meter_rows
JOIN meter_loads USING (source_file)
QUALIFY row_number() OVER (PARTITION BY source_record_id ORDER BY load_no) = 1
