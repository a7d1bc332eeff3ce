-- Per carrier severity shares and weighted index, ranked.
WITH g AS (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arr,
           avg(CAST(arrival_delay > 15 AS INTEGER)) * 100 AS pct15,
           avg(CAST(arrival_delay > 60 AS INTEGER)) * 100 AS pct60,
           avg(CAST(arrival_delay > 120 AS INTEGER)) * 100 AS pct120
    FROM prepared WHERE cancelled = 0 GROUP BY airline_name
), d AS (
    SELECT *, round_even((avg_arr * 0.4 + pct15 * 0.3 + pct60 * 0.2 + pct120 * 0.1) * 100, 0) / 100 + 0.0 AS dsi FROM g
)
SELECT CAST(row_number() OVER (ORDER BY dsi DESC, airline_name) AS INTEGER) AS rank, * FROM d
