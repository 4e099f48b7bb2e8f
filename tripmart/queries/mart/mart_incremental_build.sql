-- uses: fresh_facts_per_batch
-- The mart never loses a row, so its newest date before a build is the newest date of any earlier build.
SELECT * EXCLUDE (as_of, cutoff)
FROM (
    SELECT *, (SELECT max(pickup_date) FROM fresh_facts_per_batch WHERE as_of < this.as_of) - 62 AS cutoff
    FROM fresh_facts_per_batch this
)
WHERE as_of = (SELECT min(batch_no) FROM trip_feed) OR pickup_date >= coalesce(cutoff, DATE '1900-01-01')
QUALIFY as_of = max(as_of) OVER (PARTITION BY pickup_date, pickup_zone)
