-- Where late arrivals begin and how far they spread through each aircraft's day.
SELECT * FROM (
WITH RECURSIVE l AS (
    SELECT *, row_number() OVER (PARTITION BY TAIL_NUMBER, CAST(SCHEDULED_DEPARTURE AS DATE) ORDER BY SCHEDULED_DEPARTURE, LEG_ID) AS place,
           CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS dep,
           CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS arr
    FROM legs
), k AS (
    SELECT b.TAIL_NUMBER AS tail, CAST(b.SCHEDULED_DEPARTURE AS DATE) AS day, b.place, b.ORIGIN_AIRPORT AS origin,
           coalesce(b.arr > 15, false) AS late, a.place IS NOT NULL AS knocked, least(a.arr, b.dep) AS minutes
    FROM l AS b LEFT JOIN l AS a
      ON a.TAIL_NUMBER = b.TAIL_NUMBER AND CAST(a.SCHEDULED_DEPARTURE AS DATE) = CAST(b.SCHEDULED_DEPARTURE AS DATE)
     AND a.place = b.place - 1 AND a.arr > 15 AND b.dep > 15 AND a.DESTINATION_AIRPORT = b.ORIGIN_AIRPORT
), c AS (
    SELECT row_number() OVER () AS root, origin, tail, day, place, 0 AS legs, CAST(0 AS DOUBLE) AS minutes
    FROM k WHERE late AND NOT knocked
    UNION ALL
    SELECT c.root, c.origin, k.tail, k.day, k.place, c.legs + 1, c.minutes + k.minutes
    FROM c JOIN k ON k.tail = c.tail AND k.day = c.day AND k.place = c.place + 1 AND k.knocked
), r AS (
    SELECT root, any_value(origin) AS origin, max(legs) AS legs, max(minutes) AS minutes FROM c GROUP BY root
)
SELECT origin AS origin_airport, CAST(count(*) AS BIGINT) AS roots, CAST(sum(legs) AS BIGINT) AS knocked_on_legs,
       sum(minutes) AS inherited_minutes, CAST(max(legs) AS BIGINT) AS longest_chain
FROM r GROUP BY origin
) AS t
