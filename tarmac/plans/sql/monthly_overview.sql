-- Month of year: flights, unrounded on-time percent, mean arrival delay.
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       CAST(count(*) AS BIGINT) AS flights, avg(otp_flag) * 100 AS otp_pct, avg(arrival_delay) AS avg_arr
FROM prepared WHERE month IS NOT NULL GROUP BY month
