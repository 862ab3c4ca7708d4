SELECT failed_rule, count(trip_id) AS rejected
FROM (VALUES ('time_order'), ('not_positive')) rules (failed_rule)
LEFT JOIN tagged USING (failed_rule)
GROUP BY ALL
