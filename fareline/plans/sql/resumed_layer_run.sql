SELECT 'raw' AS layer, raw_trips AS row_count, gross_revenue AS revenue, 1 AS finished_in_attempt
FROM losses
UNION ALL SELECT 'trusted', trusted_trips, net_revenue, 1 FROM losses
UNION ALL SELECT 'refined', trusted_trips, net_revenue, 2 FROM losses
