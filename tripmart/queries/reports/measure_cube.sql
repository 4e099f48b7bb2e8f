-- uses: additive_gold
SELECT ['month,weekday,zone', 'month,weekday', 'month,zone', 'month', 'weekday,zone', 'weekday', 'zone', 'total']
        [grouping(pickup_month, weekday, pickup_zone) + 1] AS grain,
    pickup_month, weekday, pickup_zone, sum(rides)::BIGINT AS trips, sum(takings) AS revenue,
    revenue / nullif(trips, 0) AS revenue_per_trip, sum(miles) / nullif(trips, 0) AS avg_distance,
    sum(peak_rides) / nullif(trips, 0) AS peak_trip_share
FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS pickup_month, isodow(pickup_date)::INT AS weekday FROM additive_gold)
GROUP BY CUBE (pickup_month, weekday, pickup_zone)
HAVING count(*) > 0
