-- uses: judged_summaries, judged_attempts
SELECT 'run_history' AS source_table, run_id AS record_id, unnest(broken) AS field_name, site_id FROM judged_summaries
UNION ALL
SELECT 'run_attempts', attempt_id, 'status', site_id FROM judged_attempts WHERE NOT known_status
UNION ALL
SELECT 'run_attempts', attempt_id, 'run_utc', site_id FROM judged_attempts WHERE attempt_utc IS NULL
UNION ALL
SELECT 'check_results', result_id, 'passed', site_id FROM check_results
WHERE passed IS NULL OR lower(passed) NOT IN ('true', 'false')
UNION ALL
SELECT 'sites', site_id, 'max_data_age_days', site_id FROM sites WHERE max_data_age_days < 0
UNION ALL
SELECT 'sites', site_id, 'max_run_age_hours', site_id FROM sites WHERE max_run_age_hours < 0
