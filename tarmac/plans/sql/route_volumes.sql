-- Flights per directed airport pair.
SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS flights
FROM prepared WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
