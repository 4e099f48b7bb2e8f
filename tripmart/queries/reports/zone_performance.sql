-- uses: additive_gold
SELECT pickup_zone, row_number() OVER (ORDER BY sum(rides) DESC, pickup_zone NULLS LAST) AS position,
    sum(rides)::BIGINT AS trips, sum(takings) AS revenue, revenue / nullif(trips, 0) AS revenue_per_trip,
    sum(miles) / nullif(trips, 0) AS avg_distance
FROM additive_gold
GROUP BY pickup_zone
