-- Top 50 routes by rri (descending), ties by origin then destination.
SELECT CAST(row_number() OVER (ORDER BY rri DESC, origin_airport, destination_airport) AS INTEGER) AS rank, origin_airport, destination_airport, route, flights, otp_pct, avg_arr, cancel_pct, avg_dist, rri
FROM (__ROUTE_SCORECARD__) ORDER BY rri DESC, origin_airport, destination_airport LIMIT 50
