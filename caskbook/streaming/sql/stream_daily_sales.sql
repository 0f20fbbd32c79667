WITH {{paired}}
SELECT sale_date, {{daily_totals}} FROM latest GROUP BY sale_date
