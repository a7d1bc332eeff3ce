-- Twenty states with the highest per-airport mean departure delay.
SELECT CAST(row_number() OVER (ORDER BY avg_dep DESC, state) AS INTEGER) AS rank, state, airports, avg_dep
FROM (
    SELECT state, CAST(count(*) AS BIGINT) AS airports, CAST(CAST(sum(CAST(CAST(avg_dep AS VARCHAR) AS DECIMAL(28, 15))) AS VARCHAR) AS DOUBLE) / nullif(count(avg_dep), 0) AS avg_dep
    FROM (__AIRPORT_SCORECARD__) WHERE state IS NOT NULL GROUP BY state
) ORDER BY avg_dep DESC, state LIMIT 20
