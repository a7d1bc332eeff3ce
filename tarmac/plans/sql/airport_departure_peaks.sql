WITH timed AS (
    SELECT ORIGIN_AIRPORT AS origin_airport,
        CAST(try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS TIMESTAMP)
            + to_minutes(CAST(SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 + DEPARTURE_DELAY AS BIGINT)) AS departed
    FROM (SELECT DISTINCT * FROM flights)
    WHERE coalesce(CANCELLED, 0) <> 1 AND ORIGIN_AIRPORT IS NOT NULL AND NOT isnan(DEPARTURE_DELAY)
        AND (SCHEDULED_DEPARTURE = 2400 OR SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60)
),
opened AS (
    -- Whole minutes, so 15 minutes without their end are 14 with it.
    SELECT *, count(*) OVER (PARTITION BY origin_airport ORDER BY departed RANGE BETWEEN CURRENT ROW AND INTERVAL 14 MINUTE FOLLOWING) AS n
    FROM timed WHERE departed IS NOT NULL
),
best AS (SELECT *, max(n) OVER (PARTITION BY origin_airport, CAST(departed AS DATE)) AS peak FROM opened)
SELECT origin_airport, CAST(departed AS DATE) AS day, count(*) AS departures, max(n) AS peak_departures, min(CASE WHEN n = peak THEN departed END) AS peak_start
FROM best GROUP BY ALL
