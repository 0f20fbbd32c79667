-- The `positions` of the stores, and the `distances` between any two of them.
points AS (
    SELECT store_number, sale_date, invoice_item_number,
           regexp_extract(store_location, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS point,
           TRY_CAST(point['x'] AS DOUBLE) AS lon, TRY_CAST(point['y'] AS DOUBLE) AS lat
    FROM invoice_facts
    WHERE store_number != ''
),
positions AS (
    SELECT store_number, lon, lat
    FROM points
    WHERE abs(lon) <= 180 AND abs(lat) <= 90
    QUALIFY row_number() OVER (
        PARTITION BY store_number ORDER BY sale_date DESC NULLS LAST, invoice_item_number DESC) = 1
),
distances AS (
    SELECT a.store_number, b.store_number AS neighbor_number,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM positions AS a, positions AS b
)
