-- Month-by-month export for each year.
SELECT year, month, month_name, season, quarter, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(otp_flag) AS BIGINT) AS on_time, CAST(sum(cancelled) AS BIGINT) AS cancellations,
       avg(arrival_delay) AS avg_arr, avg(departure_delay) AS avg_dep,
       round_even(sum(otp_flag) / count(*) * 100 * 100, 0) / 100 + 0.0 AS otp_pct,
       round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
FROM prepared WHERE month_name IS NOT NULL AND year IS NOT NULL GROUP BY year, month, month_name, season, quarter
