-- Carrier performance export keyed by code and name.
SELECT airline, airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(otp_flag) AS BIGINT) AS on_time,
       CAST(sum(cancelled) AS BIGINT) AS cancellations, avg(arrival_delay) AS avg_arr, avg(departure_delay) AS avg_dep,
       avg(airline_delay) AS avg_airline_delay, avg(weather_delay) AS avg_weather_delay,
       avg(late_aircraft_delay) AS avg_late_aircraft_delay, avg(air_system_delay) AS avg_air_system_delay,
       round_even(sum(otp_flag) / count(*) * 100 * 100, 0) / 100 + 0.0 AS otp_pct,
       round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
FROM prepared WHERE airline IS NOT NULL AND airline_name IS NOT NULL GROUP BY airline, airline_name
