-- Carriers from worst to best on-time rate.
SELECT CAST(row_number() OVER (ORDER BY otp_pct, airline_name) AS INTEGER) AS position, *
FROM (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
) AS t
