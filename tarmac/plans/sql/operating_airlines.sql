-- Sorted carrier names with an operated flight.
SELECT CAST(row_number() OVER (ORDER BY airline_name) AS INTEGER) AS position, airline_name
FROM (SELECT DISTINCT airline_name FROM prepared WHERE cancelled = 0 AND airline_name IS NOT NULL)
