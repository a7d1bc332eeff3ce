-- Map layer: origin airports inside the mainland box with at least 200 departures.
WITH g AS (
    SELECT origin_airport AS iata_code, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(departure_delay) AS avg_dep,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE origin_airport IS NOT NULL GROUP BY origin_airport HAVING count(*) >= 200
), j AS (
    SELECT g.iata_code, a.AIRPORT AS airport, a.CITY AS city, a.STATE AS state,
           CAST(a.LATITUDE AS DOUBLE) AS latitude, CAST(a.LONGITUDE AS DOUBLE) AS longitude,
           flights, on_time, cancellations, avg_dep, otp_pct, cancel_pct
    FROM g JOIN airports AS a ON g.iata_code = a.IATA_CODE
    WHERE a.LATITUDE IS NOT NULL AND a.LONGITUDE IS NOT NULL
      AND a.LATITUDE BETWEEN 15 AND 75 AND a.LONGITUDE BETWEEN -180 AND -50
)
SELECT *, avg_dep AS value, flights / max(flights) OVER () * 45 + 5 AS size FROM j
