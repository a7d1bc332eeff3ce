-- Delay export per carrier and month of operated flights.
SELECT airline_name, month, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr,
       avg(departure_delay) AS avg_dep, avg(airline_delay) AS avg_airline_delay, avg(weather_delay) AS avg_weather_delay,
       avg(late_aircraft_delay) AS avg_late_aircraft_delay, avg(air_system_delay) AS avg_air_system_delay,
       avg(security_delay) AS avg_security_delay
FROM prepared WHERE cancelled = 0 AND airline_name IS NOT NULL AND month IS NOT NULL GROUP BY airline_name, month
