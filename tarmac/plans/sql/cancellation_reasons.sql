-- Cancellations by known reason with shares, largest first.
WITH c AS (
    SELECT CASE cancellation_reason WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
                WHEN 'D' THEN 'Security' END AS reason, CAST(count(*) AS BIGINT) AS cancellations
    FROM prepared WHERE cancelled = 1 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY cancellations DESC, reason) AS INTEGER) AS position, reason, cancellations,
       cancellations / sum(cancellations) OVER () * 100 AS share_pct
FROM c WHERE reason IS NOT NULL
