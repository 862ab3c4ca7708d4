SELECT
    raw_trips AS total_registros_raw,
    net_revenue AS ingreso_total_limpio,
    raw_trips - trusted_trips AS registros_descartados,
    printf('%.2f%%', rows_lost_pct) AS registros_descartados_por,
    gross_revenue AS ingreso_bruto,
    net_revenue AS ingreso_neto,
    revenue_lost_pct AS impacto_ingresos
FROM losses
