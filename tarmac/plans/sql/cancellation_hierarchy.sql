-- Cancellations by carrier, then reason, with percent of parent.
WITH leaves AS (
    SELECT airline_name,
           CASE cancellation_reason WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
                WHEN 'D' THEN 'Security' ELSE 'Other' END AS reason, count(*) AS n
    FROM prepared WHERE cancelled = 1 AND airline_name IS NOT NULL GROUP BY 1, 2
), carriers AS (SELECT airline_name, sum(n) AS n FROM leaves GROUP BY 1)
SELECT airline_name, NULL::VARCHAR AS reason, CAST(n AS BIGINT) AS cancellations,
       n / (SELECT sum(n) FROM carriers) * 100 AS pct_of_parent FROM carriers
UNION ALL
SELECT l.airline_name, l.reason, CAST(l.n AS BIGINT), l.n / c.n * 100 FROM leaves AS l JOIN carriers AS c USING (airline_name)
