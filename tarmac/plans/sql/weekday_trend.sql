-- Day-of-week trend against a 75 percent target.
WITH g AS (
    SELECT day_of_week,
           CASE WHEN day_of_week BETWEEN 1 AND 7
                THEN ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] END AS day_name,
           CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct
    FROM prepared WHERE day_of_week IS NOT NULL GROUP BY day_of_week
)
SELECT *, otp_pct >= 75 AS meets_target FROM g
