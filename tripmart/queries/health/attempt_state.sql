-- uses: judged_attempts, latest_valid_summaries
SELECT site_id, attempt_id,
    CASE WHEN attempt_id IS NULL THEN 'not_recorded' WHEN NOT known_status OR attempt_utc IS NULL THEN 'invalid'
         WHEN status = 'failed' THEN 'failed'
         WHEN attempt_utc < summaries.run_utc THEN 'stale' ELSE 'fresh' END AS state,
    if(state = 'invalid', NULL, attempt_utc) AS attempt_utc, if(state = 'failed', error_type, NULL) AS error_type,
    CASE state WHEN 'invalid' THEN 'invalid_attempt' WHEN 'failed' THEN 'attempt_failed' ELSE '' END AS errors,
    CASE state WHEN 'not_recorded' THEN 'no_attempt' WHEN 'stale' THEN 'stale_attempt' ELSE '' END AS warnings
FROM sites
LEFT JOIN (FROM judged_attempts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY site_id)) USING (site_id)
LEFT JOIN latest_valid_summaries summaries USING (site_id)
