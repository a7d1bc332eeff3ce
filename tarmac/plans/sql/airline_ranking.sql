-- Carriers from most to least delayed on mean arrival delay.
WITH g AS (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
)
SELECT CAST(row_number() OVER (ORDER BY avg_arr DESC, airline_name) AS INTEGER) AS rank,
       airline_name, flights, otp_pct, avg_arr, cancel_pct,
       round_even((otp_pct * 0.5 - greatest(avg_arr, 0.0) * 0.3 - cancel_pct * 2.0) * 10, 0) / 10 + 0.0 AS reliability
FROM g
