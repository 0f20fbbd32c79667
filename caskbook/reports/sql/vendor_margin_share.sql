WITH vendors AS (
    SELECT year(sale_date)::INT AS sale_year, category, vendor_number, sum(sale_dollars) AS total_sale_dollars,
           sum(sale_dollars) - sum(bottles_sold::DECIMAL(20, 0) * state_bottle_cost) AS gross_margin,
           sum(sum(sale_dollars)) OVER (PARTITION BY sale_year, category) AS market
    FROM invoice_facts
    WHERE sale_date IS NOT NULL AND sale_dollars IS NOT NULL
      AND bottles_sold IS NOT NULL AND state_bottle_cost IS NOT NULL
    GROUP BY sale_year, category, vendor_number
)
SELECT * EXCLUDE (market),
       if(total_sale_dollars > 0, gross_margin::DOUBLE / total_sale_dollars::DOUBLE, NULL) AS margin_rate,
       if(market > 0, total_sale_dollars::DOUBLE / market::DOUBLE, NULL) AS market_share
FROM vendors
