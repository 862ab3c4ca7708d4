SELECT *, format('${:,.2f}', amount) AS amount_text
FROM (
    SELECT 'Ingreso Bruto' AS label, gross_revenue AS amount FROM losses
    UNION ALL SELECT 'Ingreso Neto', net_revenue FROM losses
)
