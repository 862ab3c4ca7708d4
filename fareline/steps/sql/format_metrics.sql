SELECT
    printf('%.2f%%', rows_lost_pct) AS rows_lost,
    format('${:,.2f}', gross_revenue) AS gross_revenue,
    format('${:,.2f}', net_revenue) AS net_revenue,
    printf('%.2f%%', revenue_lost_pct) AS revenue_lost
FROM losses
