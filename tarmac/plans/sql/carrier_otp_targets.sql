-- Carrier on-time rate against the 80 percent target.
WITH g AS (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
)
SELECT *, otp_pct >= 80 AS meets_target,
       CAST(CASE WHEN otp_pct < 60 THEN 0 WHEN otp_pct < 80 THEN 1 ELSE 2 END AS INTEGER) AS band
FROM g
