-- uses: fresh_facts_per_batch
SELECT * EXCLUDE (as_of) FROM fresh_facts_per_batch WHERE as_of = (SELECT max(batch_no) FROM trip_feed)
