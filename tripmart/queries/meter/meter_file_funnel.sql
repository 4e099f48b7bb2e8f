-- uses: judged_meter_rows
SELECT source_file, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (breach = 'bad_times') AS bad_times,
    count(*) FILTER (breach = 'missing_locations') AS missing_locations,
    count(*) FILTER (breach = 'bad_distance') AS bad_distance,
    count(*) FILTER (breach = 'bad_fare') AS bad_fare,
    count(*) FILTER (breach IS NULL) - count(DISTINCT trip_key) FILTER (breach IS NULL) AS superseded,
    count(DISTINCT trip_key) FILTER (breach IS NULL) AS trips
FROM (SELECT * EXCLUDE (source_record_id), count(*) AS copies FROM judged_meter_rows GROUP BY ALL)
GROUP BY source_file
