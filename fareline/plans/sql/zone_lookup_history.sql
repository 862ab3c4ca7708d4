WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM zones
    UNION ALL
    SELECT locationid, borough, zone, service_zone, effective_at FROM revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, effective_at)
),
versions AS (
    SELECT * FROM states
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
        lag([borough, zone, service_zone]) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
)
SELECT
    locationid, (row_number() OVER in_order)::INTEGER AS version_no, borough, zone, service_zone,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
