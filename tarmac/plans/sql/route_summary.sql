-- One row over routes with at least 50 flights.
WITH s AS (SELECT * FROM (__ROUTE_SCORECARD__)),
best AS (SELECT route, otp_pct FROM s ORDER BY otp_pct DESC, origin_airport, destination_airport LIMIT 1),
worst AS (SELECT route, avg_arr FROM s ORDER BY avg_arr DESC, origin_airport, destination_airport LIMIT 1),
agg AS (SELECT CAST(count(*) AS BIGINT) AS routes, CAST(CAST(sum(CAST(CAST(avg_dist AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(avg_dist), 0) AS mean_avg_dist FROM s)
SELECT routes, best.route AS best_otp_route, best.otp_pct AS best_otp,
       worst.route AS most_delayed_route, worst.avg_arr AS most_delayed_avg_arr, mean_avg_dist
FROM agg LEFT JOIN best ON true LEFT JOIN worst ON true
