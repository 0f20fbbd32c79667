SELECT sale_date, {{daily_totals}} FROM invoice_facts GROUP BY sale_date
