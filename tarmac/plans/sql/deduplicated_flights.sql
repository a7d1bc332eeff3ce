-- One row per distinct raw flight row with its number of copies.
SELECT *, CAST(count(*) AS BIGINT) AS copies
FROM flights
GROUP BY ALL
