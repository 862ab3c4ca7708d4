SELECT rows_lost_pct, revenue_lost_pct FROM losses
