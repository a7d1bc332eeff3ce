-- Cancellations by carrier, origin, month and reason label, largest first.
WITH g AS (
    SELECT airline_name, origin_airport, month, cancel_desc, CAST(count(*) AS BIGINT) AS cancellations
    FROM prepared WHERE cancelled = 1 AND origin_airport IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT CAST(row_number() OVER (ORDER BY cancellations DESC, airline_name, origin_airport, month, cancel_desc)
            AS INTEGER) AS position, *
FROM g
