-- uses: judged_feed_rows
SELECT * EXCLUDE (payment_type, note, outcome) FROM judged_feed_rows
