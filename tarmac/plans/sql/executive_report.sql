-- One-row executive summary, unrounded.
WITH t AS (
    SELECT CAST(count(*) AS BIGINT) AS flights, CAST(count(DISTINCT airline) AS BIGINT) AS airlines,
           CAST(count(DISTINCT origin_airport) AS BIGINT) AS airports,
           CASE WHEN count(*) = 0 THEN NULL ELSE sum(otp_flag) / count(*) * 100 END AS otp_pct,
           CASE WHEN count(*) = 0 THEN NULL ELSE sum(cancelled) / count(*) * 100 END AS cancel_pct,
           sum(CASE WHEN cancelled = 0 THEN arrival_delay END) / nullif(count_if(cancelled = 0), 0) AS avg_arr,
           sum(CASE WHEN cancelled = 0 THEN departure_delay END) / nullif(count_if(cancelled = 0), 0) AS avg_dep
    FROM prepared
), c AS (
    SELECT airline_name, sum(otp_flag) / count(*) * 100 AS otp FROM prepared WHERE airline_name IS NOT NULL
    GROUP BY airline_name
), best AS (SELECT airline_name FROM c ORDER BY otp DESC, airline_name LIMIT 1),
worst AS (SELECT airline_name FROM c ORDER BY otp ASC, airline_name LIMIT 1),
peak AS (
    SELECT ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS peak_month
    FROM prepared WHERE month IS NOT NULL GROUP BY month ORDER BY avg(arrival_delay) DESC, month LIMIT 1
), k AS (SELECT top_cause, top_cause_pct FROM (__KEY_FINDINGS__))
SELECT flights, airlines, airports, otp_pct, cancel_pct, avg_arr, avg_dep, best.airline_name AS best_carrier,
       worst.airline_name AS worst_carrier, peak_month, top_cause, top_cause_pct
FROM t LEFT JOIN best ON true LEFT JOIN worst ON true LEFT JOIN peak ON true LEFT JOIN k ON true
