-- Airports reachable nonstop and with at most one connection over operated routes.
WITH e AS (
    SELECT DISTINCT origin_airport AS src, destination_airport AS dst FROM prepared
    WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
), reach AS (
    SELECT src, dst AS node FROM e
    UNION SELECT a.src, b.dst FROM e AS a JOIN e AS b ON a.dst = b.src
)
SELECT e1.src AS iata_code, e1.one_leg, coalesce(r.two_legs, 0) AS two_legs
FROM (SELECT src, CAST(count(*) AS BIGINT) AS one_leg FROM e GROUP BY src) AS e1
LEFT JOIN (SELECT src, CAST(count(*) AS BIGINT) AS two_legs FROM reach WHERE node <> src GROUP BY src) AS r USING (src)
