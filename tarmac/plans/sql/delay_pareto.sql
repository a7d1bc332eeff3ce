-- Causes by descending minutes with cumulative percent.
WITH s AS (SELECT * FROM (__DELAY_CAUSE_SHARE__)),
r AS (SELECT row_number() OVER (ORDER BY minutes DESC, position) AS rank, cause, minutes FROM s)
SELECT CAST(rank AS INTEGER) AS rank, cause, minutes, minutes / 3600 AS scaled_minutes, minutes / 60 AS hours,
       CASE WHEN sum(minutes) OVER () = 0 THEN NULL
            ELSE sum(minutes) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(minutes) OVER () * 100 END AS cum_pct
FROM r
