-- Carrier scorecard per year and month with the change from the previous calendar month.
WITH g AS (
    SELECT airline_name, year, month, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE airline_name IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY airline_name, year, month
)
SELECT g.*, g.otp_pct - p.otp_pct AS otp_change
FROM g LEFT JOIN g AS p
  ON p.airline_name = g.airline_name AND p.year * 12 + p.month = g.year * 12 + g.month - 1
