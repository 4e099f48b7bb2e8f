-- Every meter row with its record hash and whether it is valid.
-- The JSON is spelled by hand, each double with the fewest digits that read back as it.
WITH spelled AS (
    SELECT *,
        list_transform([fare_amount, tip_amount, tolls_amount, total_amount, trip_distance], lambda x:
            CASE WHEN isnan(x) THEN '"NaN"'
                 WHEN isinf(x) THEN if(x > 0, '"Infinity"', '"-Infinity"')
                 WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
                 ELSE regexp_replace(CASE x WHEN printf('%.14E', x)::DOUBLE THEN printf('%.14E', x)
                                            WHEN printf('%.15E', x)::DOUBLE THEN printf('%.15E', x)
                                            ELSE printf('%.16E', x) END,
                                     '(\.\d+?)0*E\+?(-?)0*(\d+)', '\1E\2\3') END) AS doubles
    FROM meter_trips
)
SELECT * EXCLUDE (doubles),
    sha256('{' || concat_ws(',',
        '"dolocationid":' || dolocationid,
        '"fare_amount":' || doubles[1],
        '"passenger_count":' || passenger_count,
        '"payment_type":' || payment_type,
        '"pulocationid":' || pulocationid,
        '"store_and_fwd_flag":' || to_json(store_and_fwd_flag),
        '"tip_amount":' || doubles[2],
        '"tolls_amount":' || doubles[3],
        '"total_amount":' || doubles[4],
        '"tpep_dropoff_datetime":' || strftime(tpep_dropoff_datetime, '"%Y-%m-%dT%H:%M:%S.%g"'),
        '"tpep_pickup_datetime":' || strftime(tpep_pickup_datetime, '"%Y-%m-%dT%H:%M:%S.%g"'),
        '"trip_distance":' || doubles[5],
        '"vendorid":' || vendorid) || '}') AS source_record_id,
    regexp_extract(source_file, '\d{4}-\d{2}') AS source_month,
    tpep_pickup_datetime::DATE AS pickup_date,
    (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip_key,
    CASE WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE THEN 'bad_times'
         WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_locations'
         WHEN (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE THEN 'bad_distance'
         WHEN (isfinite(fare_amount) AND fare_amount >= 0) IS NOT TRUE THEN 'bad_fare' END AS breach
FROM spelled
