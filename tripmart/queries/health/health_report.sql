-- uses: latest_run_state, snapshot_audit, check_rollup, attempt_state, data_freshness
WITH gathered AS (
    SELECT sites.site_id, least(max_data_age_days, max_run_age_hours, 0) < 0 AS bad_limit, state,
        list_transform([
            concat_ws(',', run.errors, layers.errors, checks.errors, attempt.errors, freshness.errors),
            concat_ws(',', run.warnings, attempt.warnings, freshness.warnings)
        ], lambda joined: coalesce(array_to_string(list_sort(regexp_extract_all(joined, '\w+')), ','), '')) AS codes,
        run_age_hours, silver_rows, gold_rows, newest_pickup_date, checks_total, checks_passed
    FROM sites
    JOIN latest_run_state run USING (site_id)
    JOIN snapshot_audit layers USING (site_id)
    JOIN check_rollup checks USING (site_id)
    JOIN attempt_state attempt USING (site_id)
    LEFT JOIN data_freshness freshness ON freshness.site_id = sites.site_id AND layers.errors <> 'missing_layer'
)
SELECT * REPLACE (coalesce(status, 'refused') AS status)
FROM (SELECT site_id FROM sites)
LEFT JOIN (
    SELECT site_id,
        CASE WHEN codes[1] <> '' THEN 'failed_validation' WHEN state = 'fresh' THEN 'passed'
             ELSE 'snapshot_passed_latest_attempt_unknown' END AS status,
        codes[1] AS errors, codes[2] AS warnings, * EXCLUDE (site_id, bad_limit, state, codes)
    FROM gathered
    WHERE NOT bad_limit AND NOT contains(codes[1], 'invalid_')
) USING (site_id)
