-- Customers with scores from 1 to 5 for how recently, how often and for how much they ordered.
WITH once AS (
    SELECT DISTINCT id, customer, ordered_at, order_total FROM shop_orders WHERE customer IS NOT NULL
), customers AS (
    SELECT customer AS customer_id, max(ordered_at) AS last_ordered_at, count(*) AS orders,
           CAST(sum(order_total) / 100 AS DECIMAL(26, 2)) AS spend
    FROM once GROUP BY customer
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_ordered_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM customers
