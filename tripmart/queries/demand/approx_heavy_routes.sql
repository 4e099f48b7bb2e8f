-- uses: judged_meter_rows
SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM judged_meter_rows
WHERE breach IS NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_rows > 0.002 * total_rows
