-- The carrier scorecard as report text.
SELECT rank, airline_name AS airline, format('{:,}', flights) AS flights,
       printf('%.1f', otp_pct) || '%' AS otp, printf('%.1f', avg_arr) || ' min' AS avg_arr_delay,
       printf('%.1f', avg_dep) || ' min' AS avg_dep_delay, printf('%.2f', cancel_pct) || '%' AS cancel,
       printf('%.1f', reliability) AS reliability
FROM (__AIRLINE_SCORECARD__)
