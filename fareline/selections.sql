WITH
-- The input tables with NaN and placeholder names as null.
all_trips AS (
    SELECT * REPLACE (
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount
    )
    FROM trips
),
published_files AS (
    SELECT * REPLACE (
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge
    )
    FROM monthly_trips
),
file_trips AS (
    SELECT * RENAME (
        vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id
    )
    FROM published_files
),
zones AS (
    SELECT locationid, nullif(nullif(COLUMNS('borough|zone'), ''), 'N/A') FROM zone_lookup
),
revisions AS (
    SELECT revision_id, effective_at, locationid, nullif(nullif(COLUMNS('borough|zone'), ''), 'N/A')
    FROM zone_revisions
),
winning_changes AS (
    SELECT * REPLACE (
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount
    )
    FROM trip_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_trips AS (
    SELECT DISTINCT
        trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
        pickup_location_id, change_id AS last_change_id
    FROM (
        SELECT * FROM all_trips ANTI JOIN winning_changes USING (trip_id)
        UNION ALL BY NAME SELECT * FROM winning_changes WHERE change_type = 'upsert'
    )
),
column_types AS (
    SELECT
        column_name,
        CASE column_type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
        END AS dtype
    FROM (DESCRIBE SELECT * FROM trips)
),

-- The fleet exports, typed and with their faults.
export_texts AS (
    SELECT record_id, export_id, trim(COLUMNS(* EXCLUDE (record_id, export_id)), ' ') FROM text_trips
),
export_values AS (
    SELECT
        record_id,
        export_id,
        try_cast(regexp_extract(
            COLUMNS('datetime'), '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP),
        try_cast(regexp_extract(COLUMNS('passenger|location'), '^[+-]?\d+$') AS BIGINT),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('distance|fare'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE), 'Infinity'), '-Infinity')
    FROM export_texts
),
export_records AS (
    SELECT
        v.*,
        coalesce(t.pickup_datetime <> '' AND v.pickup_datetime IS NULL, false)
        OR coalesce(t.dropoff_datetime <> '' AND v.dropoff_datetime IS NULL, false) AS bad_time,
        coalesce(t.pickup_location_id <> '' AND v.pickup_location_id IS NULL, false) AS bad_id
    FROM export_values v JOIN export_texts t USING (record_id)
),

-- The trips of 2022 on their way through cleaning.
year_trips AS (SELECT * FROM all_trips WHERE year(pickup_datetime) = 2022),
raw AS (
    SELECT
        *,
        date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS seconds,
        seconds / 60 AS minutes,
        minutes / 60 AS hours,
        pickup_datetime::DATE AS pickup_date,
        date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        hour(pickup_datetime)::INTEGER AS hour,
        dayname(pickup_datetime) AS day_of_week,
        CASE
            WHEN hour < 6 THEN 'Madrugada'
            WHEN hour < 10 THEN 'Mañana (Pico)'
            WHEN hour < 16 THEN 'Mediodía (Valle)'
            WHEN hour < 20 THEN 'Tarde (Pico)'
            ELSE 'Noche (Valle)'
        END AS franja_horaria,
        year_trips AS source_row
    FROM year_trips
),
valid AS (
    SELECT * FROM raw
    WHERE pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
),
valid_once AS (SELECT DISTINCT ON (trip_id) * FROM valid),
distance_fence AS (
    SELECT
        count(*) AS rows_in,
        quantile_cont(trip_distance, 0.25) AS q1,
        quantile_cont(trip_distance, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM valid
),
distance_inliers AS (
    SELECT valid.* FROM valid JOIN distance_fence ON trip_distance BETWEEN lower_fence AND upper_fence
),
fare_fence AS (
    SELECT
        count(*) AS rows_in,
        quantile_cont(fare_amount, 0.25) AS q1,
        quantile_cont(fare_amount, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM distance_inliers
),
inliers AS (
    SELECT distance_inliers.*
    FROM distance_inliers JOIN fare_fence ON fare_amount BETWEEN lower_fence AND upper_fence
),
trusted AS (SELECT * FROM inliers WHERE trip_distance < 100 AND fare_amount < 500),
tagged AS (
    SELECT
        *,
        CASE
            WHEN (pickup_datetime < dropoff_datetime) IS NOT TRUE THEN 'time_order'
            WHEN trip_id NOT IN (SELECT trip_id FROM valid) THEN 'not_positive'
            WHEN trip_id NOT IN (SELECT trip_id FROM distance_inliers) THEN 'distance_outlier'
            WHEN trip_id NOT IN (SELECT trip_id FROM inliers) THEN 'fare_outlier'
            WHEN trip_id NOT IN (SELECT trip_id FROM trusted) THEN 'hard_cap'
        END AS failed_rule
    FROM raw
),

-- The figures that several reports share.
kpi_trips AS (
    SELECT * FROM trusted JOIN zones ON locationid = pickup_location_id
    WHERE minutes > 1 AND zone IS NOT NULL AND borough IS NOT NULL
),
zone_means AS (
    SELECT
        zone,
        borough,
        count(*) AS cantidad_viajes,
        avg(fare_amount / trip_distance) AS ingreso_promedio_milla,
        avg(fare_amount / minutes) AS ingreso_promedio_minuto,
        avg(trip_distance / hours) AS velocidad_promedio_mph
    FROM kpi_trips
    GROUP BY ALL
),
zone_ranks AS (
    SELECT
        * EXCLUDE (by_fare, by_speed),
        avg(by_fare) OVER (PARTITION BY round(ingreso_promedio_milla, 6)) AS ranking_rentabilidad,
        avg(by_speed) OVER (PARTITION BY round(velocidad_promedio_mph, 6)) AS ranking_eficiencia
    FROM (
        SELECT
            *,
            row_number() OVER (ORDER BY ingreso_promedio_milla DESC) AS by_fare,
            row_number() OVER (ORDER BY velocidad_promedio_mph DESC) AS by_speed
        FROM zone_means
    )
),
city_means AS (
    SELECT
        avg(ingreso_promedio_milla) AS ingreso_promedio_por_milla,
        avg(ingreso_promedio_minuto) AS ingreso_promedio_por_minuto,
        avg(velocidad_promedio_mph) AS velocidad_promedio_kmph
    FROM zone_means
),
losses AS (
    SELECT
        *,
        100 * (raw_trips - trusted_trips) / nullif(raw_trips, 0) AS rows_lost_pct,
        100 * (gross_revenue - net_revenue) / nullif(gross_revenue, 0) AS revenue_lost_pct
    FROM (
        SELECT
            (SELECT count(*) FROM raw) AS raw_trips,
            (SELECT count(*) FROM trusted) AS trusted_trips,
            (SELECT coalesce(sum(fare_amount), 0) FROM raw) AS gross_revenue,
            (SELECT coalesce(sum(fare_amount), 0) FROM trusted) AS net_revenue
    )
)
