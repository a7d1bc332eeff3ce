-- Carrier by cause mean delay minutes, one decimal.
SELECT airline_name,
       round_even(avg(airline_delay) * 10, 0) / 10 + 0.0 AS airline,
       round_even(avg(weather_delay) * 10, 0) / 10 + 0.0 AS weather,
       round_even(avg(late_aircraft_delay) * 10, 0) / 10 + 0.0 AS late_aircraft,
       round_even(avg(air_system_delay) * 10, 0) / 10 + 0.0 AS air_system,
       round_even(avg(security_delay) * 10, 0) / 10 + 0.0 AS security
FROM prepared GROUP BY airline_name
