SELECT * REPLACE (CASE lower(passed) WHEN 'true' THEN true WHEN 'false' THEN false END AS passed)
FROM check_results
QUALIFY run_id = max(run_id) OVER (PARTITION BY site_id)
