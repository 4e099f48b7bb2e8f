-- uses: feed_gold
SELECT *, row_number() OVER (ORDER BY pickup_date, trip_count DESC, pickup_zone) AS position FROM feed_gold
