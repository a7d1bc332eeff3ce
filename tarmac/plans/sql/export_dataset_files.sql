-- The route export cut to its first 1000 rows, as written to the download files.
SELECT * FROM (__EXPORT_ROUTES__) WHERE position <= 1000
