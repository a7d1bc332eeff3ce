-- Month by weekday mean arrival delay, one decimal.
WITH g AS (SELECT month, day_of_week, avg(arrival_delay) AS a FROM prepared WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       round_even(max(a) FILTER (WHERE day_of_week = 1) * 10, 0) / 10 + 0.0 AS d1,
       round_even(max(a) FILTER (WHERE day_of_week = 2) * 10, 0) / 10 + 0.0 AS d2,
       round_even(max(a) FILTER (WHERE day_of_week = 3) * 10, 0) / 10 + 0.0 AS d3,
       round_even(max(a) FILTER (WHERE day_of_week = 4) * 10, 0) / 10 + 0.0 AS d4,
       round_even(max(a) FILTER (WHERE day_of_week = 5) * 10, 0) / 10 + 0.0 AS d5,
       round_even(max(a) FILTER (WHERE day_of_week = 6) * 10, 0) / 10 + 0.0 AS d6,
       round_even(max(a) FILTER (WHERE day_of_week = 7) * 10, 0) / 10 + 0.0 AS d7
FROM g GROUP BY month
