-- uses: judged_meter_rows
SELECT pickup_date, vendorid, count(*) AS records, count(*) FILTER (breach IS NULL) AS valid_records
FROM (SELECT DISTINCT * EXCLUDE (source_file, source_month, source_record_id) FROM judged_meter_rows)
GROUP BY ALL
