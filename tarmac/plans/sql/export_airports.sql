-- Origin-airport performance export with airport details.
WITH g AS (
    SELECT origin_airport, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(departure_delay) AS avg_dep,
           round_even(sum(otp_flag) / count(*) * 100 * 100, 0) / 100 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE origin_airport IS NOT NULL GROUP BY origin_airport
)
SELECT g.*, a.IATA_CODE AS iata_code, a.AIRPORT AS airport, a.CITY AS city, a.STATE AS state
FROM g LEFT JOIN airports AS a ON g.origin_airport = a.IATA_CODE
