-- Sixty busiest airports with a bubble size scaled to the busiest.
SELECT CAST(row_number() OVER (ORDER BY flights DESC, iata_code) AS INTEGER) AS rank,
       iata_code, city, flights, avg_dep, flights / max(flights) OVER () * 40 + 5 AS size
FROM (SELECT * FROM (__AIRPORT_SCORECARD__) ORDER BY flights DESC, iata_code LIMIT 60)
