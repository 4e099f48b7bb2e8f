-- uses: judged_summaries
SELECT * EXCLUDE (body, broken), valid_trips + filtered_rows = bronze_batch_rows AS reconciles
FROM judged_summaries
WHERE broken = []
