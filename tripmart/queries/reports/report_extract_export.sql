-- uses: latest_check_results
SELECT site_id,
    rank() OVER (PARTITION BY site_id ORDER BY pickup_date NULLS FIRST, pickup_zone NULLS FIRST) AS position,
    * EXCLUDE (site_id, checks), coalesce(checks, 0) AS site_checks
FROM stored_metrics
LEFT JOIN (SELECT site_id, count(*) AS checks FROM latest_check_results GROUP BY site_id) USING (site_id)
