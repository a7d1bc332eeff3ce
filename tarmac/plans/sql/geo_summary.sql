-- One row over the map layer.
WITH s AS (SELECT * FROM (__GEO_AIRPORTS__)),
d AS (SELECT iata_code, avg_dep FROM s ORDER BY avg_dep DESC, iata_code LIMIT 1),
o AS (SELECT iata_code, otp_pct FROM s ORDER BY otp_pct DESC, iata_code LIMIT 1),
b AS (SELECT iata_code, flights FROM s ORDER BY flights DESC, iata_code LIMIT 1),
agg AS (SELECT CAST(count(*) AS BIGINT) AS airports FROM s)
SELECT airports, d.iata_code AS worst_delay_airport, d.avg_dep AS worst_avg_dep,
       o.iata_code AS best_otp_airport, o.otp_pct AS best_otp, b.iata_code AS busiest_airport, b.flights AS busiest_flights
FROM agg LEFT JOIN d ON true LEFT JOIN o ON true LEFT JOIN b ON true
