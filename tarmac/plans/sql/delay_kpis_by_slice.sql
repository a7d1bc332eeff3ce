-- The delay headline for every carrier and month filter, null meaning all.
WITH g AS (
    SELECT airline_name, month, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr,
           avg(CAST(arrival_delay > 15 AS INTEGER)) * 100 AS pct_over_15,
           coalesce(sum(airline_delay), 0.0) AS c1, coalesce(sum(weather_delay), 0.0) AS c2,
           coalesce(sum(late_aircraft_delay), 0.0) AS c3, coalesce(sum(air_system_delay), 0.0) AS c4,
           coalesce(sum(security_delay), 0.0) AS c5
    FROM prepared WHERE cancelled = 0 AND airline_name IS NOT NULL AND month IS NOT NULL
    GROUP BY GROUPING SETS ((airline_name, month), (airline_name), (month), ())
), t AS (
    SELECT *, c1 + c2 + c3 + c4 + c5 AS total,
           CASE WHEN c1 >= c2 AND c1 >= c3 AND c1 >= c4 AND c1 >= c5 THEN 'Airline'
                WHEN c2 >= c3 AND c2 >= c4 AND c2 >= c5 THEN 'Weather'
                WHEN c3 >= c4 AND c3 >= c5 THEN 'Late Aircraft'
                WHEN c4 >= c5 THEN 'Air System' ELSE 'Security' END AS top_cause,
           greatest(c1, c2, c3, c4, c5) AS top_minutes
    FROM g
)
SELECT airline_name, month, flights, avg_arr, pct_over_15, top_cause,
       CASE WHEN total = 0 THEN 0.0 ELSE top_minutes / total * 100 END AS top_cause_pct, total AS total_cause_minutes
FROM t
