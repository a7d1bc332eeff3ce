-- The stored prepared table holds exactly the prepared flights.
SELECT * FROM prepared
