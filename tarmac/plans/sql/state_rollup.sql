-- Per state of the map layer.
SELECT state, CAST(count(*) AS BIGINT) AS airports, CAST(CAST(sum(CAST(CAST(avg_dep AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(avg_dep), 0) AS avg_dep, CAST(CAST(sum(CAST(CAST(otp_pct AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(otp_pct), 0) AS otp_pct,
       CAST(sum(flights) AS BIGINT) AS flights
FROM (__GEO_AIRPORTS__) WHERE state IS NOT NULL GROUP BY state
