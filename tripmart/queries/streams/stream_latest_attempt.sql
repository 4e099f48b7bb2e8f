-- uses: judged_attempts
SELECT site_id, max(attempt_id) AS latest_attempt_id, arg_max(status, attempt_id) AS latest_status,
    arg_max(attempt_utc, attempt_id) AS latest_utc, last_success_id,
    count(*) FILTER (last_success_id IS NULL OR attempt_id > last_success_id) AS failures_since_success
FROM (
    SELECT *, max(attempt_id) FILTER (status = 'success') OVER (PARTITION BY site_id) AS last_success_id
    FROM judged_attempts
    WHERE known_status AND attempt_utc IS NOT NULL
)
GROUP BY site_id, last_success_id
