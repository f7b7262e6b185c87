-- uses: clean_franchises
WITH distances AS (
    SELECT franchise_id, s.supplier_id, ingredient, approved,
        12742 * asin(least(1, sqrt(sin(radians(f.latitude - s.latitude) / 2) ** 2
            + cos(radians(f.latitude)) * cos(radians(s.latitude)) * sin(radians(f.longitude - s.longitude) / 2) ** 2)))
            AS km
    FROM clean_franchises f, clean_suppliers s
)
SELECT shop.franchise_id, shop.supplier_id, own.km AS current_km, other.supplier_id AS nearest_supplier_id,
    other.km AS nearest_km
FROM clean_franchises shop
LEFT JOIN distances own ON own.franchise_id = shop.franchise_id AND own.supplier_id = shop.supplier_id
LEFT JOIN distances other
    ON other.franchise_id = shop.franchise_id AND other.approved = 'Y'
    AND other.ingredient = ifnull(own.ingredient, other.ingredient)
QUALIFY row_number() OVER (PARTITION BY shop.franchise_id ORDER BY round(other.km, 9), other.supplier_id) = 1
