WITH ordered AS (
    SELECT *, CAST(SCHEDULED_DEPARTURE AS DATE) AS day,
        CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS delay,
        row_number() OVER (PARTITION BY TAIL_NUMBER, CAST(SCHEDULED_DEPARTURE AS DATE) ORDER BY SCHEDULED_DEPARTURE, LEG_ID) AS k
    FROM legs WHERE TAIL_NUMBER IS NOT NULL
),
runs AS (
    SELECT *, coalesce(delay > 15, false) AS late,
        sum(CASE WHEN coalesce(delay > 15, false) THEN 0 ELSE 1 END) OVER (PARTITION BY TAIL_NUMBER, day ORDER BY k) AS run,
        max(CASE WHEN delay <= 15 THEN k ELSE 0 END) OVER (PARTITION BY TAIL_NUMBER, day) AS last_in_time
    FROM ordered
)
SELECT (list(LEG_ID ORDER BY k))[2] AS leg_id, TAIL_NUMBER AS tail_number, (list(SCHEDULED_DEPARTURE ORDER BY k))[2] AS raised_at,
    count(*) AS late_legs, max(delay) AS worst_delay, arg_max(DESTINATION_AIRPORT, k) AS last_airport, any_value(last_in_time) > max(k) AS recovered
FROM runs WHERE late GROUP BY TAIL_NUMBER, day, run HAVING count(*) > 1
