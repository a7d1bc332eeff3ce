-- One row over the carrier scorecard.
WITH s AS (
    SELECT airline_name, count(*) AS flights, avg(arrival_delay) AS avg_arr,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
), best AS (SELECT airline_name, otp_pct FROM s ORDER BY otp_pct DESC, airline_name LIMIT 1),
worst AS (SELECT airline_name, otp_pct FROM s ORDER BY otp_pct ASC, airline_name LIMIT 1),
agg AS (SELECT CAST(count(*) AS BIGINT) AS carriers, CAST(CAST(sum(CAST(CAST(otp_pct AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(otp_pct), 0) AS mean_otp_pct, CAST(CAST(sum(CAST(CAST(avg_arr AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(avg_arr), 0) AS mean_avg_arr,
               CAST(coalesce(sum(flights), 0) AS BIGINT) AS total_flights FROM s)
SELECT carriers,
       regexp_extract(best.airline_name, '(\S+)', 1) AS best_carrier, best.otp_pct AS best_otp,
       regexp_extract(worst.airline_name, '(\S+)', 1) AS worst_carrier, worst.otp_pct AS worst_otp,
       mean_otp_pct, mean_avg_arr, total_flights
FROM agg LEFT JOIN best ON true LEFT JOIN worst ON true
