-- Retention by first-order month.
WITH o AS (
    SELECT DISTINCT id, customer, CAST(date_trunc('month', ordered_at) AS DATE) AS month
    FROM shop_orders WHERE customer IS NOT NULL
), c AS (
    SELECT customer, min(month) AS cohort_month FROM o GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.month) AS INTEGER) AS months_since,
       s.cohort_size, count(DISTINCT o.customer) AS active_customers, count(DISTINCT o.id) AS orders
FROM o JOIN c USING (customer) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
