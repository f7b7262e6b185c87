-- uses: clean_franchises, clean_transactions
WITH RECURSIVE walks AS (
    SELECT a.franchise_id AS here, b.franchise_id AS there
    FROM clean_franchises a
    JOIN clean_franchises b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        <= sin(1 / 12742) ** 2
), reached (franchise_id, here) AS (
    SELECT franchise_id, franchise_id FROM clean_franchises
    UNION
    SELECT franchise_id, there FROM reached JOIN walks USING (here)
)
SELECT franchise_id, area_id, area_franchises, (cents * 0.01)::DECIMAL(22, 2) AS revenue,
    ((20000 * cents + sum(cents) OVER area) // nullif(2 * sum(cents) OVER area, 0)) / 100 AS area_share_pct
FROM (
    SELECT franchise_id, min(here) AS area_id, count(*) AS area_franchises,
        (SELECT ifnull(100 * sum(total_price), 0)::BIGINT FROM clean_transactions sale
            WHERE sale.franchise_id = reached.franchise_id) AS cents
    FROM reached
    GROUP BY 1
)
WINDOW area AS (PARTITION BY area_id)
