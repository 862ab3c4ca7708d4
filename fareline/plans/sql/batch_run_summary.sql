SELECT
    'Consulta ejecutada correctamente. Total registros: ' || raw_trips AS msg,
    raw_trips AS dataframe_count,
    trusted_trips AS processed_data,
    raw_trips - trusted_trips AS registros_descartados,
    printf('%.2f%%', rows_lost_pct) AS registros_descartados_por,
    gross_revenue AS ingreso_bruto,
    net_revenue AS ingreso_neto,
    revenue_lost_pct AS impacto_ingresos,
    city_means.*
FROM losses POSITIONAL JOIN city_means
