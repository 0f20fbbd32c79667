-- From `links`, which join each store to itself and its neighbours: each store's `store_groups` row.
reached(store_number, member) AS (
    SELECT store_number, store_number FROM links
    UNION
    SELECT reached.store_number, neighbor_number FROM reached JOIN links ON member = links.store_number
),
store_groups AS (
    SELECT reached.store_number, min(member) AS first_store, count(*) AS stores, sum(dollars) AS dollars
    FROM reached
    JOIN (SELECT store_number AS member, sum(sale_dollars) AS dollars FROM invoice_facts GROUP BY ALL) USING (member)
    GROUP BY ALL
)
