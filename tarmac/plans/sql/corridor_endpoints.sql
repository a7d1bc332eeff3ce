-- Distinct airports at either end of the thirty busiest pairs.
SELECT DISTINCT iata_code FROM (
    SELECT origin_airport AS iata_code FROM (__TOP_CORRIDORS__)
    UNION ALL SELECT destination_airport FROM (__TOP_CORRIDORS__)
) WHERE iata_code IS NOT NULL
