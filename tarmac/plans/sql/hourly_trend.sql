-- Hour-of-day trend, cancelled flights included.
SELECT dep_hour, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
       avg(arrival_delay) AS avg_arr, round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct
FROM prepared WHERE dep_hour >= 0 GROUP BY dep_hour
