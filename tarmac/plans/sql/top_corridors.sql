-- Thirty busiest directed pairs with a line opacity.
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_airport, destination_airport) AS INTEGER) AS rank,
       origin_airport, destination_airport, flights, 0.15 + 0.65 * (flights / max(flights) OVER ()) AS opacity
FROM (SELECT * FROM (__ROUTE_VOLUMES__) ORDER BY flights DESC, origin_airport, destination_airport LIMIT 30)
