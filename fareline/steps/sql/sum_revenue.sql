SELECT gross_revenue, net_revenue FROM losses
