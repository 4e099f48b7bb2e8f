-- uses: site_layers
SELECT *, failures = 0 AS passed
FROM (
    SELECT site_id,
        unnest(['staging_trip_id_not_null', 'staging_pickup_datetime_not_null', 'staging_pickup_zone_not_null',
                'staging_trip_id_unique', 'mart_pickup_date_not_null', 'mart_pickup_zone_not_null',
                'mart_trip_count_not_null', 'mart_grain_unique']) AS test_name,
        unnest([null_trip_ids, null_pickup_times, null_pickup_zones, repeated_non_null_ids, null_dates, null_zones,
                null_counts, repeated_keys]) AS failures
    FROM site_layers
)
