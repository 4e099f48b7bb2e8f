-- uses: judged_feed_rows
SELECT batch_no, outcome, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY batch_no) AS batch_share
FROM judged_feed_rows
GROUP BY batch_no, outcome
