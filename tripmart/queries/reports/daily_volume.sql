-- uses: additive_gold
SELECT site_id, pickup_date, sum(rides)::BIGINT AS trips FROM additive_gold GROUP BY ALL
