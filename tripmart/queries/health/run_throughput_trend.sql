-- uses: run_summaries_parsed
SELECT run_utc::DATE AS run_date, count(*) AS runs, count(DISTINCT site_id) AS active_sites,
    count(source_sha256) FILTER (run_id > first_run_of_file) AS reruns, sum(bronze_batch_rows)::BIGINT AS input_rows,
    sum(filtered_rows) / nullif(sum(bronze_batch_rows), 0) AS filtered_share,
    sum(bronze_batch_rows) FILTER (duration_seconds IS NOT NULL) / nullif(sum(duration_seconds), 0) AS rows_per_second
FROM (SELECT *, min(run_id) OVER (PARTITION BY site_id, source_sha256) AS first_run_of_file FROM run_summaries_parsed)
GROUP BY run_date
