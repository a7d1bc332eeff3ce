-- Each carrier's on-time flights against the on-time share of all flights from the same airports, months and hours.
WITH s AS (
    SELECT airline_name, otp_flag,
           avg(otp_flag) OVER (PARTITION BY origin_airport, month, dep_hour) AS share
    FROM prepared WHERE origin_airport IS NOT NULL AND airline_name IS NOT NULL
)
SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
       sum(share) AS expected_on_time, 100.0 * (sum(otp_flag) - sum(share)) / count(*) AS gap_pct
FROM s GROUP BY airline_name
