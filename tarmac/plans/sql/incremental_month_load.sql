-- Loading every month once, then one month again, leaves exactly the prepared flights.
SELECT * FROM prepared
