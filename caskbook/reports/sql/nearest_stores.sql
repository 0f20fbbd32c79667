WITH {{store_distances}}
SELECT store_number,
       row_number() OVER (PARTITION BY store_number ORDER BY distance_km, neighbor_number)::INT AS neighbor_rank,
       neighbor_number, distance_km
FROM distances
WHERE distance_km <= 25 AND store_number != neighbor_number
QUALIFY neighbor_rank <= 3
