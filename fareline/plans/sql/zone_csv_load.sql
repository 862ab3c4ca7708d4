WITH records AS (
    SELECT
        line_no,
        regexp_extract(
            line_text,
            '^(\d{1,9}|"\d{1,9}")' || repeat(',("(?:[^"]|"")*"|(?:[^",](?:"[^",]*")*)*)', 3) || '$',
            ['id', 'borough', 'zone', 'service_zone']
        ) AS fields
    FROM zone_file_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_file_lines)
),
unquoted AS (
    SELECT
        line_no,
        trim(fields.id, '"')::BIGINT AS locationid,
        [
            nullif(nullif(if(name LIKE '"%', replace(name[2:-2], '""', '"'), name), ''), 'N/A')
            FOR name IN [fields.borough, fields.zone, fields.service_zone]
        ] AS names
    FROM records
    WHERE fields.id <> ''
)
SELECT locationid, names[1] AS borough, names[2] AS zone, names[3] AS service_zone, line_no
FROM unquoted
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
