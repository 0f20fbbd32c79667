-- The typed records of `batch`, merged into `stored` in order of `arrival`.
sequenced AS (SELECT *, NULL::BIGINT AS arrival FROM stored UNION ALL BY NAME SELECT * FROM batch),
merged AS (
    SELECT earliest.* REPLACE (
               latest.sale_date AS sale_date, latest.store_name AS store_name,
               latest.bottles_sold AS bottles_sold, latest.sale_dollars AS sale_dollars,
               latest.volume_sold_liters AS volume_sold_liters, latest.volume_sold_gallons AS volume_sold_gallons,
               latest._loaded_at AS _loaded_at),
           earliest.sale_date AS first_sale_date, latest.arrival AS last_arrival, latest.record_count,
           CASE WHEN latest.arrival IS NULL THEN 'untouched'
                WHEN earliest.arrival IS NULL THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM (SELECT * FROM sequenced
          QUALIFY row_number() OVER (PARTITION BY invoice_item_number ORDER BY arrival NULLS FIRST) = 1) AS earliest
    JOIN (SELECT *, count(arrival) OVER (PARTITION BY invoice_item_number) AS record_count FROM sequenced
          QUALIFY row_number() OVER (PARTITION BY invoice_item_number ORDER BY arrival DESC NULLS LAST) = 1) AS latest
        USING (invoice_item_number)
)
