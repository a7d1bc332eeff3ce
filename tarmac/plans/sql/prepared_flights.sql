-- Prepared flights: cleaned measures, derived labels and carrier names.
SELECT
    c.year, c.month, c.day_of_week, c.airline, c.origin_airport, c.destination_airport,
    c.scheduled_departure, c.departure_delay, c.arrival_delay, c.distance,
    c.cancelled, c.diverted, c.cancellation_reason,
    c.airline_delay, c.weather_delay, c.late_aircraft_delay, c.air_system_delay, c.security_delay,
    CASE WHEN c.month BETWEEN 1 AND 12
         THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][c.month] END AS month_name,
    CASE WHEN c.day_of_week BETWEEN 1 AND 7
         THEN ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][c.day_of_week] END AS day_name,
    CASE WHEN c.month IN (12, 1, 2) THEN 'Winter' WHEN c.month IN (3, 4, 5) THEN 'Spring'
         WHEN c.month IN (6, 7, 8) THEN 'Summer' WHEN c.month IN (9, 10, 11) THEN 'Fall' END AS season,
    CASE WHEN c.month BETWEEN 1 AND 12 THEN 'Q' || CAST((c.month - 1) // 3 + 1 AS VARCHAR) END AS quarter,
    c.origin_airport || ' → ' || c.destination_airport AS route,
    CASE c.cancellation_reason WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
         WHEN 'D' THEN 'Security' ELSE 'Not Cancelled' END AS cancel_desc,
    CAST(c.arrival_delay <= 15 AND c.cancelled = 0 AS INTEGER) AS otp_flag,
    CASE WHEN c.arrival_delay <= 0 THEN 'On Time' WHEN c.arrival_delay <= 15 THEN 'Minor 1-15m'
         WHEN c.arrival_delay <= 60 THEN 'Moderate 16-60m' WHEN c.arrival_delay <= 120 THEN 'Severe 61-120m'
         ELSE 'Critical >120m' END AS delay_cat,
    coalesce(TRY_CAST(substr(printf('%04d', c.scheduled_departure), 1, 2) AS INTEGER), -1) AS dep_hour,
    coalesce(a.AIRLINE, c.airline) AS airline_name
FROM (
    SELECT
        CAST(YEAR AS INTEGER) AS year,
        CAST(MONTH AS INTEGER) AS month,
        CAST(DAY_OF_WEEK AS INTEGER) AS day_of_week,
        AIRLINE AS airline,
        ORIGIN_AIRPORT AS origin_airport,
        DESTINATION_AIRPORT AS destination_airport,
        CAST(SCHEDULED_DEPARTURE AS INTEGER) AS scheduled_departure,
        CASE WHEN isnan(DEPARTURE_DELAY) THEN 0.0 ELSE coalesce(DEPARTURE_DELAY, 0.0) END AS departure_delay,
        CASE WHEN isnan(ARRIVAL_DELAY) THEN 0.0 ELSE coalesce(ARRIVAL_DELAY, 0.0) END AS arrival_delay,
        coalesce(CASE WHEN regexp_matches(DISTANCE, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
                      THEN TRY_CAST(trim(DISTANCE) AS DOUBLE) END, 0.0) AS distance,
        coalesce(CAST(CANCELLED AS INTEGER), 0) AS cancelled,
        coalesce(CAST(DIVERTED AS INTEGER), 0) AS diverted,
        coalesce(CANCELLATION_REASON, 'N/A') AS cancellation_reason,
        CASE WHEN isnan(AIRLINE_DELAY) THEN 0.0 ELSE coalesce(AIRLINE_DELAY, 0.0) END AS airline_delay,
        CASE WHEN isnan(WEATHER_DELAY) THEN 0.0 ELSE coalesce(WEATHER_DELAY, 0.0) END AS weather_delay,
        CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN 0.0 ELSE coalesce(LATE_AIRCRAFT_DELAY, 0.0) END AS late_aircraft_delay,
        CASE WHEN isnan(AIR_SYSTEM_DELAY) THEN 0.0 ELSE coalesce(AIR_SYSTEM_DELAY, 0.0) END AS air_system_delay,
        CASE WHEN isnan(SECURITY_DELAY) THEN 0.0 ELSE coalesce(SECURITY_DELAY, 0.0) END AS security_delay
    FROM flights
) AS c
LEFT JOIN airlines AS a ON c.airline = a.IATA_CODE
