-- One-row cancellation headline.
WITH t AS (
    SELECT CAST(count_if(cancelled = 1) AS BIGINT) AS cancellations, count(*) AS n,
           count_if(cancelled = 1 AND cancellation_reason = 'B') AS weather,
           count_if(cancelled = 1 AND cancellation_reason = 'A') AS carrier
    FROM prepared
), w AS (
    SELECT month FROM prepared WHERE cancelled = 1 AND month IS NOT NULL
    GROUP BY month ORDER BY count(*) DESC, month LIMIT 1
)
SELECT cancellations,
       CASE WHEN n = 0 THEN NULL ELSE cancellations / n * 100 END AS cancel_pct,
       CASE WHEN cancellations = 0 THEN NULL ELSE weather / cancellations * 100 END AS weather_pct,
       CASE WHEN cancellations = 0 THEN NULL ELSE carrier / cancellations * 100 END AS carrier_pct,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][w.month] AS worst_month
FROM t LEFT JOIN w ON true
