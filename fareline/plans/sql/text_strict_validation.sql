SELECT
    export_id,
    count(*) AS records,
    count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (bad_id) AS bad_location_ids,
    min(record_id) FILTER (bad_time OR bad_id) AS first_bad_record,
    first_bad_record IS NULL AS accepted
FROM export_records
GROUP BY export_id
