-- uses: feed_gold, affected_dates
SELECT *,
    pickup_date IN (SELECT pickup_date FROM affected_dates WHERE batch_no = (SELECT max(batch_no) FROM trip_feed))
        AS refreshed
FROM feed_gold
