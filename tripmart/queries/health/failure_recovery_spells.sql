-- uses: judged_attempts
SELECT min(attempt_id) AS first_attempt_id, site_id, count(*) FILTER (status = 'failed') AS failures,
    arg_min_null(error_type, attempt_id) AS first_error_type, arg_min(attempt_utc, attempt_id) AS started_utc,
    max(attempt_utc) FILTER (status = 'success') AS recovered_utc,
    date_diff('microsecond', started_utc, recovered_utc) / 1e6 AS recovery_seconds
FROM (
    SELECT *,
        count(*) FILTER (status = 'success') OVER (PARTITION BY site_id ORDER BY attempt_id DESC) AS successes_left
    FROM judged_attempts
    WHERE known_status AND attempt_utc IS NOT NULL
)
GROUP BY site_id, successes_left
HAVING failures > 0
