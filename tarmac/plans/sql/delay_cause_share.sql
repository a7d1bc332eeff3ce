-- Minutes per cause for operated flights and percent of all cause minutes.
WITH s AS (
    SELECT coalesce(sum(airline_delay), 0.0) AS c1, coalesce(sum(weather_delay), 0.0) AS c2,
           coalesce(sum(late_aircraft_delay), 0.0) AS c3, coalesce(sum(air_system_delay), 0.0) AS c4,
           coalesce(sum(security_delay), 0.0) AS c5
    FROM prepared WHERE cancelled = 0
), c AS (
    SELECT 1 AS position, 'Airline' AS cause, c1 AS minutes, c1 + c2 + c3 + c4 + c5 AS total FROM s
    UNION ALL SELECT 2, 'Weather', c2, c1 + c2 + c3 + c4 + c5 FROM s
    UNION ALL SELECT 3, 'Late Aircraft', c3, c1 + c2 + c3 + c4 + c5 FROM s
    UNION ALL SELECT 4, 'Air System', c4, c1 + c2 + c3 + c4 + c5 FROM s
    UNION ALL SELECT 5, 'Security', c5, c1 + c2 + c3 + c4 + c5 FROM s
)
SELECT CAST(position AS INTEGER) AS position, cause, minutes,
       minutes / (CASE WHEN total = 0 THEN 1.0 ELSE total END) * 100 AS pct
FROM c
