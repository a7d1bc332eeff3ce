-- Top 15 routes by avg_arr (descending), ties by origin then destination.
SELECT CAST(row_number() OVER (ORDER BY avg_arr DESC, origin_airport, destination_airport) AS INTEGER) AS rank, origin_airport, destination_airport, route, flights, otp_pct, avg_arr, rri
FROM (__ROUTE_SCORECARD__) ORDER BY avg_arr DESC, origin_airport, destination_airport LIMIT 15
