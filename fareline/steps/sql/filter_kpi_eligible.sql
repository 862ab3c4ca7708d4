SELECT source_row.* REPLACE (coalesce(passenger_count, 1) AS passenger_count)
FROM trusted
WHERE minutes > 1
