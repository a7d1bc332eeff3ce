-- Four overlapping statuses with shares of their sum.
WITH c AS (
    SELECT
        CAST(coalesce(sum(otp_flag), 0) AS BIGINT) AS on_time,
        CAST(count_if(cancelled = 0 AND arrival_delay > 15) AS BIGINT) AS delayed,
        CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled,
        CAST(coalesce(sum(diverted), 0) AS BIGINT) AS diverted
    FROM prepared
), r AS (
    SELECT 1 AS position, 'On Time' AS status, on_time AS flights FROM c
    UNION ALL SELECT 2, 'Delayed', delayed FROM c
    UNION ALL SELECT 3, 'Cancelled', cancelled FROM c
    UNION ALL SELECT 4, 'Diverted', diverted FROM c
)
SELECT CAST(position AS INTEGER) AS position, status, flights,
       CASE WHEN sum(flights) OVER () = 0 THEN NULL ELSE flights / sum(flights) OVER () * 100 END AS share_pct
FROM r
