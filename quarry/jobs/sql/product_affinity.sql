-- Products bought together, by joining the items of each order to each other.
WITH held AS (SELECT DISTINCT order_id, sku FROM shop_order_items WHERE sku IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
one AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku <> b.sku
    GROUP BY ALL
)
SELECT sku_a, sku_b, p.n AS baskets_together, p.n / total.n AS support, p.n / a.n AS confidence,
       (p.n / a.n) / (b.n / total.n) AS lift
FROM pairs p JOIN one a ON a.sku = sku_a JOIN one b ON b.sku = sku_b CROSS JOIN total
