-- Per carrier name: volume, rates, mean delays and reliability, ranked by on-time rate.
WITH g AS (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
           CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr,
           avg(departure_delay) AS avg_dep, avg(airline_delay) AS avg_airline_delay,
           avg(weather_delay) AS avg_weather_delay, avg(late_aircraft_delay) AS avg_late_aircraft_delay,
           avg(air_system_delay) AS avg_air_system_delay, avg(security_delay) AS avg_security_delay
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
), r AS (
    SELECT *, round_even(on_time / flights * 100 * 10, 0) / 10 + 0.0 AS otp_pct,
           round_even(cancellations / flights * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM g
)
SELECT CAST(row_number() OVER (ORDER BY otp_pct DESC, airline_name) AS INTEGER) AS rank, *,
       round_even((otp_pct * 0.5 - greatest(avg_arr, 0.0) * 0.3 - cancel_pct * 2.0) * 10, 0) / 10 + 0.0 AS reliability
FROM r
