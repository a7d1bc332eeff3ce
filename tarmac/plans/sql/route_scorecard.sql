-- Directed routes with at least 50 flights.
WITH g AS (
    SELECT origin_airport, destination_airport, origin_airport || ' → ' || destination_airport AS route,
           CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr, avg(distance) AS avg_dist,
           round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY origin_airport, destination_airport HAVING count(*) >= 50
)
SELECT *, round_even((otp_pct * 0.6 - cancel_pct * 3.0 - greatest(avg_arr, 0.0) * 0.2) * 10, 0) / 10 + 0.0 AS rri FROM g
