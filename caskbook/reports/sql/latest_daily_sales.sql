SELECT sale_date, {{daily_totals}} FROM invoice_facts GROUP BY sale_date ORDER BY sale_date DESC NULLS LAST LIMIT 30
