-- Best and worst carrier, top cause, peak month.
WITH carriers AS (
    SELECT airline_name, round_even(sum(otp_flag) / count(*) * 100 * 10, 0) / 10 + 0.0 AS otp
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
), best AS (
    SELECT airline_name AS best_carrier, otp AS best_otp FROM carriers ORDER BY otp DESC, airline_name LIMIT 1
), worst AS (
    SELECT airline_name AS worst_carrier, otp AS worst_otp FROM carriers ORDER BY otp ASC, airline_name LIMIT 1
), causes AS (
    SELECT sum(late_aircraft_delay) AS c1, sum(air_system_delay) AS c2, sum(airline_delay) AS c3,
           sum(weather_delay) AS c4, sum(security_delay) AS c5 FROM prepared
), cause_rows AS (
    SELECT 1 AS pos, 'Late Aircraft' AS label, c1 AS m, c1 + c2 + c3 + c4 + c5 AS total FROM causes
    UNION ALL SELECT 2, 'Air System', c2, c1 + c2 + c3 + c4 + c5 FROM causes
    UNION ALL SELECT 3, 'Carrier', c3, c1 + c2 + c3 + c4 + c5 FROM causes
    UNION ALL SELECT 4, 'Weather', c4, c1 + c2 + c3 + c4 + c5 FROM causes
    UNION ALL SELECT 5, 'Security', c5, c1 + c2 + c3 + c4 + c5 FROM causes
), top AS (
    SELECT label AS top_cause, CASE WHEN total = 0 THEN NULL ELSE m / total * 100 END AS top_cause_pct
    FROM cause_rows WHERE m IS NOT NULL ORDER BY m DESC, pos LIMIT 1
), peak AS (
    SELECT ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS peak_month
    FROM prepared WHERE month IS NOT NULL GROUP BY month ORDER BY avg(arrival_delay) DESC, month LIMIT 1
), one AS (SELECT 1 AS k)
SELECT best_carrier, best_otp, worst_carrier, worst_otp, best_otp - worst_otp AS otp_gap,
       top_cause, top_cause_pct, peak_month
FROM one LEFT JOIN best ON true LEFT JOIN worst ON true LEFT JOIN top ON true LEFT JOIN peak ON true
