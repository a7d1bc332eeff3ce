-- Map airports that end one of the busiest corridors.
SELECT iata_code, city, latitude, longitude, flights FROM (__GEO_AIRPORTS__)
WHERE iata_code IN (SELECT iata_code FROM (__CORRIDOR_ENDPOINTS__))
