-- One-row network headline over prepared flights.
SELECT
    flights, on_time, cancellations, diversions, delayed,
    CAST(printf('%.2f', on_time / flights * 100) AS DOUBLE) + 0.0 AS otp_pct,
    CAST(printf('%.2f', cancellations / flights * 100) AS DOUBLE) + 0.0 AS cancel_pct,
    CAST(printf('%.2f', diversions / flights * 100) AS DOUBLE) + 0.0 AS divert_pct,
    delayed / flights * 100 AS delayed_pct,
    carriers, origins,
    round_even(op_arr / operated * 10, 0) / 10 + 0.0 AS avg_arr,
    round_even(op_dep / operated * 10, 0) / 10 + 0.0 AS avg_dep
FROM (
    SELECT
        CAST(count(*) AS BIGINT) AS flights,
        CAST(coalesce(sum(otp_flag), 0) AS BIGINT) AS on_time,
        CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancellations,
        CAST(coalesce(sum(diverted), 0) AS BIGINT) AS diversions,
        CAST(count_if(cancelled = 0 AND arrival_delay > 15) AS BIGINT) AS delayed,
        CAST(count(DISTINCT airline) AS BIGINT) AS carriers,
        CAST(count(DISTINCT origin_airport) AS BIGINT) AS origins,
        count_if(cancelled = 0) AS operated,
        sum(CASE WHEN cancelled = 0 THEN arrival_delay END) AS op_arr,
        sum(CASE WHEN cancelled = 0 THEN departure_delay END) AS op_dep
    FROM prepared
) AS t
