-- Cancellations per carrier, lowest rate first.
WITH g AS (
    SELECT airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancellations,
           round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
    FROM prepared WHERE airline_name IS NOT NULL GROUP BY airline_name
)
SELECT CAST(row_number() OVER (ORDER BY cancel_pct, airline_name) AS INTEGER) AS rank, * FROM g
