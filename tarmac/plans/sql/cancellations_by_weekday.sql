-- Cancellations per day of the week.
SELECT day_of_week, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week] AS day_name,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancellations,
       round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
FROM prepared WHERE day_of_week IS NOT NULL GROUP BY day_of_week
