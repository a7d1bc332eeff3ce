-- Operated flights per arrival-delay class, all five classes.
WITH classes(position, delay_cat) AS (
    VALUES (1, 'On Time'), (2, 'Minor 1-15m'), (3, 'Moderate 16-60m'), (4, 'Severe 61-120m'), (5, 'Critical >120m')
), counts AS (
    SELECT delay_cat, count(*) AS n FROM prepared WHERE cancelled = 0 GROUP BY delay_cat
)
SELECT CAST(position AS INTEGER) AS position, classes.delay_cat, CAST(coalesce(n, 0) AS BIGINT) AS flights
FROM classes LEFT JOIN counts USING (delay_cat)
