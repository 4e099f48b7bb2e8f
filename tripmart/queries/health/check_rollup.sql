-- uses: latest_check_results, latest_valid_summaries
SELECT site_id, if(readable, total, NULL) AS checks_total, if(readable, passes, NULL) AS checks_passed,
    if(readable, coalesce(names, ''), NULL) AS failed_names,
    CASE WHEN total IS NULL THEN 'no_checks' WHEN NOT readable THEN 'invalid_checks' ELSE concat_ws(',',
        if(body IS NOT NULL AND (try_cast(body ->> 'quality_checks_total' AS DOUBLE) IS DISTINCT FROM total
                                 OR try_cast(body ->> 'quality_checks_passed' AS DOUBLE) IS DISTINCT FROM passes),
            'check_totals_mismatch', NULL),
        if(names IS NOT NULL, 'failed_checks', NULL)) END AS errors
FROM sites
LEFT JOIN (
    SELECT site_id, count(*) AS total, count(*) FILTER (passed) AS passes, count(passed) = count(*) AS readable,
        string_agg(check_name, ',' ORDER BY result_id) FILTER (NOT passed) AS names
    FROM latest_check_results GROUP BY site_id
) USING (site_id)
LEFT JOIN latest_valid_summaries USING (site_id)
