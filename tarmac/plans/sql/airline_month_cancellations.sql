-- Carrier by month cancellation rates, empty cells 0.
WITH g AS (
    SELECT airline_name, month, avg(cancelled) AS r FROM prepared WHERE month BETWEEN 1 AND 12 GROUP BY 1, 2
)
SELECT airline_name, regexp_extract(airline_name, '(\S+)', 1) AS short_name,
       coalesce(round_even(max(r) FILTER (WHERE month = 1) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m1,
       coalesce(round_even(max(r) FILTER (WHERE month = 2) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m2,
       coalesce(round_even(max(r) FILTER (WHERE month = 3) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m3,
       coalesce(round_even(max(r) FILTER (WHERE month = 4) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m4,
       coalesce(round_even(max(r) FILTER (WHERE month = 5) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m5,
       coalesce(round_even(max(r) FILTER (WHERE month = 6) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m6,
       coalesce(round_even(max(r) FILTER (WHERE month = 7) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m7,
       coalesce(round_even(max(r) FILTER (WHERE month = 8) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m8,
       coalesce(round_even(max(r) FILTER (WHERE month = 9) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m9,
       coalesce(round_even(max(r) FILTER (WHERE month = 10) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m10,
       coalesce(round_even(max(r) FILTER (WHERE month = 11) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m11,
       coalesce(round_even(max(r) FILTER (WHERE month = 12) * 100 * 100, 0) / 100 + 0.0, 0.0) AS m12
FROM g GROUP BY airline_name
