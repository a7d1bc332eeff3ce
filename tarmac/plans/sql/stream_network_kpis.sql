-- Once every flight has arrived, the streamed KPI row equals the batch one.
SELECT * FROM (__NETWORK_KPIS__)
