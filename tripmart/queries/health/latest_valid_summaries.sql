-- uses: judged_summaries
-- Each site's latest summary, if that one is valid.
SELECT * FROM judged_summaries QUALIFY run_id = max(run_id) OVER (PARTITION BY site_id) AND broken = []
