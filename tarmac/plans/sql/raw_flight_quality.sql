-- Per raw column: nulls and rule breaks; plus exact repeats.
WITH m AS (
    SELECT f.*,
           f.AIRLINE IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL) AS airline_known,
           f.ORIGIN_AIRPORT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) AS origin_known,
           f.DESTINATION_AIRPORT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) AS destination_known
    FROM flights AS f
), c AS (
    SELECT count(*) AS n,
      count(*) - count(YEAR) AS n_YEAR, 0 AS b_YEAR,
      count(*) - count(MONTH) AS n_MONTH, count_if(NOT MONTH BETWEEN 1 AND 12) AS b_MONTH,
      count(*) - count(DAY) AS n_DAY, count_if(NOT DAY BETWEEN 1 AND 31) AS b_DAY,
      count(*) - count(DAY_OF_WEEK) AS n_DAY_OF_WEEK, count_if(NOT DAY_OF_WEEK BETWEEN 1 AND 7) AS b_DAY_OF_WEEK,
      count(*) - count(AIRLINE) AS n_AIRLINE, count_if(AIRLINE IS NOT NULL AND NOT airline_known) AS b_AIRLINE,
      count(*) - count(FLIGHT_NUMBER) AS n_FLIGHT_NUMBER, 0 AS b_FLIGHT_NUMBER,
      count(*) - count(TAIL_NUMBER) AS n_TAIL_NUMBER, 0 AS b_TAIL_NUMBER,
      count(*) - count(ORIGIN_AIRPORT) AS n_ORIGIN_AIRPORT,
      count_if(ORIGIN_AIRPORT IS NOT NULL AND NOT origin_known) AS b_ORIGIN_AIRPORT,
      count(*) - count(DESTINATION_AIRPORT) AS n_DESTINATION_AIRPORT,
      count_if(DESTINATION_AIRPORT IS NOT NULL AND NOT destination_known) AS b_DESTINATION_AIRPORT,
      count(*) - count(SCHEDULED_DEPARTURE) AS n_SCHEDULED_DEPARTURE,
      count_if(NOT (SCHEDULED_DEPARTURE BETWEEN 0 AND 2400 AND SCHEDULED_DEPARTURE % 100 < 60)) AS b_SCHEDULED_DEPARTURE,
      count(*) - count(DEPARTURE_TIME) AS n_DEPARTURE_TIME,
      count_if(NOT (DEPARTURE_TIME BETWEEN 0 AND 2400 AND DEPARTURE_TIME % 100 < 60)) AS b_DEPARTURE_TIME,
      count(*) - count(DEPARTURE_DELAY) AS n_DEPARTURE_DELAY, count_if(isnan(DEPARTURE_DELAY)) AS b_DEPARTURE_DELAY,
      count(*) - count(ARRIVAL_DELAY) AS n_ARRIVAL_DELAY, count_if(isnan(ARRIVAL_DELAY)) AS b_ARRIVAL_DELAY,
      count(*) - count(DISTANCE) AS n_DISTANCE,
      count_if(DISTANCE IS NOT NULL AND NOT coalesce(
          regexp_matches(DISTANCE, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
          AND isfinite(TRY_CAST(trim(DISTANCE) AS DOUBLE)), false)) AS b_DISTANCE,
      count(*) - count(DIVERTED) AS n_DIVERTED, count_if(NOT DIVERTED IN (0, 1)) AS b_DIVERTED,
      count(*) - count(CANCELLED) AS n_CANCELLED, count_if(NOT CANCELLED IN (0, 1)) AS b_CANCELLED,
      count(*) - count(CANCELLATION_REASON) AS n_CANCELLATION_REASON,
      count_if(NOT CANCELLATION_REASON IN ('A', 'B', 'C', 'D')) AS b_CANCELLATION_REASON,
      count(*) - count(AIR_SYSTEM_DELAY) AS n_AIR_SYSTEM_DELAY, count_if(isnan(AIR_SYSTEM_DELAY)) AS b_AIR_SYSTEM_DELAY,
      count(*) - count(SECURITY_DELAY) AS n_SECURITY_DELAY, count_if(isnan(SECURITY_DELAY)) AS b_SECURITY_DELAY,
      count(*) - count(AIRLINE_DELAY) AS n_AIRLINE_DELAY, count_if(isnan(AIRLINE_DELAY)) AS b_AIRLINE_DELAY,
      count(*) - count(LATE_AIRCRAFT_DELAY) AS n_LATE_AIRCRAFT_DELAY,
      count_if(isnan(LATE_AIRCRAFT_DELAY)) AS b_LATE_AIRCRAFT_DELAY,
      count(*) - count(WEATHER_DELAY) AS n_WEATHER_DELAY, count_if(isnan(WEATHER_DELAY)) AS b_WEATHER_DELAY
    FROM m
), u AS (
    UNPIVOT c ON COLUMNS('^[nb]_') INTO NAME k VALUE v
)
SELECT substr(k, 3) AS column_name, CAST(any_value(n) AS BIGINT) AS rows,
       CAST(max(v) FILTER (WHERE k LIKE 'n\_%' ESCAPE '\') AS BIGINT) AS null_count,
       CAST(max(v) FILTER (WHERE k LIKE 'b\_%' ESCAPE '\') AS BIGINT) AS bad_count
FROM u GROUP BY substr(k, 3)
UNION ALL
SELECT '*', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS BIGINT)
FROM flights
