-- One-row delay headline for operated flights.
WITH s AS (
    SELECT CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr,
           avg(CAST(arrival_delay > 15 AS INTEGER)) * 100 AS pct_over_15,
           coalesce(sum(airline_delay), 0.0) AS c1, coalesce(sum(weather_delay), 0.0) AS c2,
           coalesce(sum(late_aircraft_delay), 0.0) AS c3, coalesce(sum(air_system_delay), 0.0) AS c4,
           coalesce(sum(security_delay), 0.0) AS c5
    FROM prepared WHERE cancelled = 0
), c AS (
    SELECT 1 AS pos, 'Airline' AS label, c1 AS m FROM s UNION ALL SELECT 2, 'Weather', c2 FROM s
    UNION ALL SELECT 3, 'Late Aircraft', c3 FROM s UNION ALL SELECT 4, 'Air System', c4 FROM s
    UNION ALL SELECT 5, 'Security', c5 FROM s
), top AS (SELECT label, m FROM c ORDER BY m DESC, pos LIMIT 1)
SELECT flights, avg_arr, pct_over_15, top.label AS top_cause,
       CASE WHEN c1 + c2 + c3 + c4 + c5 = 0 THEN 0.0 ELSE top.m / (c1 + c2 + c3 + c4 + c5) * 100 END AS top_cause_pct,
       c1 + c2 + c3 + c4 + c5 AS total_cause_minutes
FROM s, top
