-- Mean cause minutes per operated flight, by month.
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       avg(airline_delay) AS airline_delay, avg(weather_delay) AS weather_delay,
       avg(late_aircraft_delay) AS late_aircraft_delay, avg(air_system_delay) AS air_system_delay,
       avg(security_delay) AS security_delay
FROM prepared WHERE cancelled = 0 AND month IS NOT NULL GROUP BY month
