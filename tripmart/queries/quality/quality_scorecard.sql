-- uses: latest_check_results
SELECT *, count(*) OVER site AS checks_total, count(*) FILTER (passed) OVER site AS checks_passed,
    checks_passed / checks_total AS pass_rate
FROM latest_check_results
WINDOW site AS (PARTITION BY site_id)
