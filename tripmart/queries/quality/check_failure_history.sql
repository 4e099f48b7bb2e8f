SELECT check_name, date_trunc('week', checked_at_utc)::DATE AS week_start, count(*) AS results,
    count(*) FILTER (lower(passed) = 'true') AS passes, count(*) FILTER (lower(passed) = 'false') AS failures,
    results - passes - failures AS unreadable,
    count(DISTINCT site_id) FILTER (lower(passed) = 'false') AS failing_sites,
    passes / results AS pass_rate
FROM check_results
GROUP BY check_name, week_start
