-- Fifteen airports with the lowest mean departure delay.
SELECT CAST(row_number() OVER (ORDER BY avg_dep, iata_code) AS INTEGER) AS rank,
       iata_code, airport, city, flights, avg_dep, otp_pct
FROM (__AIRPORT_SCORECARD__) ORDER BY avg_dep, iata_code LIMIT 15
