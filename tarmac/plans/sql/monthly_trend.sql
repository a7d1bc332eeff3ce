-- Month-of-year trend.
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
       CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr,
       round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
       round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
FROM prepared WHERE month IS NOT NULL GROUP BY month
