-- uses: latest_valid_summaries
SELECT site_id, latest_run_id AS run_id,
    round_even(date_diff('microsecond', run_utc, TIMESTAMP '2024-04-02 12:00:00') / 3.6e6, 0) / 1000 AS run_age_hours,
    round_even((duration_seconds::DECIMAL(30, 12) * 1000)::DOUBLE, 0) / 1000 AS duration_seconds,
    CASE WHEN latest_run_id IS NULL THEN 'no_summary' WHEN run_utc IS NULL THEN 'invalid_summary'
         WHEN valid_trips + filtered_rows <> bronze_batch_rows THEN 'accounting_mismatch' ELSE '' END AS errors,
    concat_ws(',', if(run_utc IS NOT NULL AND duration_seconds IS NULL, 'no_duration', NULL),
                   if(run_age_hours > max_run_age_hours, 'run_too_old', NULL)) AS warnings
FROM sites
LEFT JOIN (SELECT site_id, max(run_id) AS latest_run_id FROM run_history GROUP BY site_id) USING (site_id)
LEFT JOIN latest_valid_summaries USING (site_id)
