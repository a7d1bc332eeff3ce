-- Operated flights and mean arrival delay by scheduled departure hour.
SELECT dep_hour, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr
FROM prepared WHERE cancelled = 0 AND dep_hour >= 0 GROUP BY dep_hour
