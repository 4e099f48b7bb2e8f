-- uses: judged_summaries
SELECT site_id, try_cast(entry AS DATE) AS pickup_date, count(DISTINCT run_id) AS refresh_count,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    arg_max_null(body ->> 'source_file_name', run_id) AS last_source_file,
    (arg_max(run_utc, run_id)::DATE - pickup_date)::INT AS days_to_settle
FROM (SELECT *, unnest(body ->> '$.affected_dates[*]') AS entry FROM judged_summaries WHERE broken = [])
WHERE regexp_full_match(entry, '\d{4}-\d\d-\d\d') AND pickup_date >= DATE '0001-01-01'
GROUP BY site_id, pickup_date
