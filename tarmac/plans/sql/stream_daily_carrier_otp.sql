-- Final per-date, per-carrier on-time figures once every flight has arrived.
SELECT make_date(f.YEAR, f.MONTH, f.DAY) AS flight_date, f.AIRLINE AS airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(CAST(coalesce(CASE WHEN isnan(f.ARRIVAL_DELAY) THEN 0.0 ELSE f.ARRIVAL_DELAY END, 0.0) <= 15
                     AND coalesce(f.CANCELLED, 0) = 0 AS INTEGER)) AS BIGINT) AS on_time,
       round_even(1000.0 * sum(CAST(coalesce(CASE WHEN isnan(f.ARRIVAL_DELAY) THEN 0.0 ELSE f.ARRIVAL_DELAY END, 0.0) <= 15
                     AND coalesce(f.CANCELLED, 0) = 0 AS INTEGER)) / count(*), 0) / 10 + 0.0 AS otp_pct
FROM flights AS f LEFT JOIN airlines AS a ON f.AIRLINE = a.IATA_CODE
GROUP BY 1, 2
