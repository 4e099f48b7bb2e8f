-- uses: feed_gold
SELECT (row_number() OVER (ORDER BY pickup_date DESC, trip_count DESC, pickup_zone))::INT AS position, *
FROM feed_gold
QUALIFY position <= 20
