WITH ordered AS (
    SELECT *, CAST(SCHEDULED_DEPARTURE AS DATE) AS day, row_number() OVER w AS k,
        CASE WHEN ORIGIN_AIRPORT = lag(DESTINATION_AIRPORT) OVER w THEN 0 ELSE 1 END AS starts
    FROM legs WHERE TAIL_NUMBER IS NOT NULL
    WINDOW w AS (PARTITION BY TAIL_NUMBER, CAST(SCHEDULED_DEPARTURE AS DATE) ORDER BY SCHEDULED_DEPARTURE, LEG_ID)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY TAIL_NUMBER, day ORDER BY k) AS run FROM ordered),
stretches AS (
    SELECT a.day, a.TAIL_NUMBER, a.k AS first, b.k AS last,
        CASE WHEN NOT isnan(b.ARRIVAL_DELAY) AND NOT isnan(a.DEPARTURE_DELAY) THEN b.ARRIVAL_DELAY - a.DEPARTURE_DELAY END AS gain,
        list(c.DESTINATION_AIRPORT ORDER BY c.k) AS stops, a.ORIGIN_AIRPORT AS origin
    FROM runs a JOIN runs b ON a.TAIL_NUMBER = b.TAIL_NUMBER AND a.day = b.day AND a.run = b.run AND a.k < b.k
    JOIN runs c ON a.TAIL_NUMBER = c.TAIL_NUMBER AND a.day = c.day AND c.k BETWEEN a.k AND b.k
    GROUP BY ALL
)
SELECT list_prepend(origin, stops) AS airports, count(DISTINCT day) AS days, count(*) AS occurrences, avg(gain) AS avg_delay_gain
FROM stretches GROUP BY 1 HAVING count(DISTINCT day) >= 10
