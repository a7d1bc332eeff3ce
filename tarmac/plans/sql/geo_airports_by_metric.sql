-- The map layer once for each metric other than the mean delay.
SELECT m.metric, iata_code, airport, city, state, latitude, longitude, flights,
       CAST(CASE m.metric WHEN 'otp_pct' THEN otp_pct WHEN 'cancel_pct' THEN cancel_pct ELSE flights END AS DOUBLE) AS value,
       size
FROM (__GEO_AIRPORTS__) AS g CROSS JOIN (VALUES ('otp_pct'), ('cancel_pct'), ('flights')) AS m(metric)
