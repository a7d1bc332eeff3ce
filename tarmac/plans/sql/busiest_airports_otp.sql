-- Twenty busiest airports, worst on-time rate first.
SELECT CAST(row_number() OVER (ORDER BY otp_pct, iata_code) AS INTEGER) AS rank,
       iata_code, iata_code || ' · ' || coalesce(city, '') AS label, flights, otp_pct, otp_pct >= 75 AS meets_target
FROM (SELECT * FROM (__AIRPORT_SCORECARD__) ORDER BY flights DESC, iata_code LIMIT 20)
