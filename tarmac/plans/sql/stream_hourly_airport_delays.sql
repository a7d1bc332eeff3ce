-- Final three-hour sliding windows per origin airport once every flight has arrived.
WITH t AS (
    SELECT ORIGIN_AIRPORT AS origin_airport,
           CAST(make_date(YEAR, MONTH, DAY) AS TIMESTAMP)
             + to_minutes(CAST((SCHEDULED_DEPARTURE // 100) * 60 + SCHEDULED_DEPARTURE % 100 AS BIGINT)) AS ts,
           CANCELLED, DEPARTURE_DELAY
    FROM flights WHERE SCHEDULED_DEPARTURE IS NOT NULL AND ORIGIN_AIRPORT IS NOT NULL
), w AS (
    SELECT origin_airport, date_trunc('hour', ts) - to_hours(k) AS window_start, CANCELLED, DEPARTURE_DELAY
    FROM t, (VALUES (0), (1), (2)) AS o(k)
)
SELECT origin_airport, window_start, window_start + INTERVAL 3 HOUR AS window_end, CAST(count(*) AS BIGINT) AS flights,
       CAST(count_if(CANCELLED IS DISTINCT FROM 1) AS BIGINT) AS operated,
       avg(CASE WHEN CANCELLED IS DISTINCT FROM 1 AND NOT isnan(DEPARTURE_DELAY) THEN DEPARTURE_DELAY END) AS avg_dep_delay
FROM w GROUP BY origin_airport, window_start
