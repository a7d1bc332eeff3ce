-- All four seasons in calendar order.
WITH seasons(position, season) AS (VALUES (1, 'Winter'), (2, 'Spring'), (3, 'Summer'), (4, 'Fall')),
g AS (
    SELECT season, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE season IS NOT NULL GROUP BY season
)
SELECT CAST(position AS INTEGER) AS position, seasons.season, flights, on_time, cancellations, avg_arr, otp_pct,
       cancel_pct, otp_pct >= 75 AS meets_target
FROM seasons LEFT JOIN g USING (season)
