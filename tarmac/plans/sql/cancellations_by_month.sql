-- Cancellations per calendar month.
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancellations,
       round_even(sum(cancelled) / count(*) * 100 * 100, 0) / 100 + 0.0 AS cancel_pct
FROM prepared WHERE month IS NOT NULL GROUP BY month
