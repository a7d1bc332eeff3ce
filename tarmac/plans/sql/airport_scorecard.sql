-- Origin airports with at least 500 departures, with airport details, ranked by on-time rate.
WITH g AS (
    SELECT origin_airport AS iata_code, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(departure_delay) AS avg_dep,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE origin_airport IS NOT NULL GROUP BY origin_airport HAVING count(*) >= 500
)
SELECT CAST(row_number() OVER (ORDER BY g.otp_pct DESC, g.iata_code) AS INTEGER) AS rank,
       g.*, a.AIRPORT AS airport, a.CITY AS city, a.STATE AS state,
       CAST(a.LATITUDE AS DOUBLE) AS latitude, CAST(a.LONGITUDE AS DOUBLE) AS longitude
FROM g LEFT JOIN airports AS a ON g.iata_code = a.IATA_CODE
