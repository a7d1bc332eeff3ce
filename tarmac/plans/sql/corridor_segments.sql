-- Busiest corridors whose both ends are on the map.
SELECT c.rank, c.origin_airport, c.destination_airport, c.flights, c.opacity,
       o.latitude AS origin_latitude, o.longitude AS origin_longitude,
       d.latitude AS destination_latitude, d.longitude AS destination_longitude
FROM (__TOP_CORRIDORS__) AS c
JOIN (__GEO_AIRPORTS__) AS o ON c.origin_airport = o.iata_code
JOIN (__GEO_AIRPORTS__) AS d ON c.destination_airport = d.iata_code
