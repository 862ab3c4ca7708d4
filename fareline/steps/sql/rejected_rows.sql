SELECT source_row.*, failed_rule FROM tagged WHERE failed_rule IN ('time_order', 'not_positive')
