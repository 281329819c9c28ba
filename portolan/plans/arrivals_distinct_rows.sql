-- Distinct arrival rows over all 28 columns, NULL equal to NULL.
SELECT DISTINCT * FROM arrivals
