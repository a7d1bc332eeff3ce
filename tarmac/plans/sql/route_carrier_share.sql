-- Each carrier's share of the flights on every directed route, with its rank on the route.
WITH c AS (
    SELECT origin_airport, destination_airport, airline_name, CAST(count(*) AS BIGINT) AS flights
    FROM prepared
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND airline_name IS NOT NULL
    GROUP BY origin_airport, destination_airport, airline_name
)
SELECT *, flights / sum(flights) OVER (PARTITION BY origin_airport, destination_airport) * 100 AS share_pct,
       CAST(row_number() OVER (PARTITION BY origin_airport, destination_airport ORDER BY flights DESC, airline_name)
            AS INTEGER) AS carrier_rank
FROM c
