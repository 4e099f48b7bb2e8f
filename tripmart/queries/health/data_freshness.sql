SELECT site_id, newest AS newest_pickup_date, (DATE '2024-04-02' - newest)::INT AS age_days,
    if(newest IS NULL, 'bad_pickup_time', '') AS errors,
    concat_ws(',', if(age_days < 0, 'data_in_future', NULL), if(age_days > max_data_age_days, 'data_too_old', NULL))
        AS warnings
FROM sites
JOIN (
    SELECT site_id, if(count(pickup_datetime) = count(*), max(pickup_datetime)::DATE, NULL) AS newest
    FROM stored_trips GROUP BY site_id
) USING (site_id)
