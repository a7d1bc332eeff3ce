-- One row over airports with at least 500 departures.
WITH s AS (SELECT * FROM (__AIRPORT_SCORECARD__)),
best AS (SELECT iata_code, otp_pct FROM s ORDER BY otp_pct DESC, iata_code LIMIT 1),
worst AS (SELECT iata_code, avg_dep FROM s ORDER BY avg_dep DESC, iata_code LIMIT 1),
agg AS (SELECT CAST(count(*) AS BIGINT) AS airports, CAST(CAST(sum(CAST(CAST(otp_pct AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(otp_pct), 0) AS mean_otp_pct,
               CAST(coalesce(sum(flights), 0) AS BIGINT) AS total_flights FROM s)
SELECT airports, best.iata_code AS best_otp_airport, best.otp_pct AS best_otp,
       worst.iata_code AS worst_delay_airport, worst.avg_dep AS worst_avg_dep, mean_otp_pct, total_flights
FROM agg LEFT JOIN best ON true LEFT JOIN worst ON true
