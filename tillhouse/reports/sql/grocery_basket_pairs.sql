WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding,
        (SELECT count(DISTINCT order_id) FROM distinct_basket_lines) AS n
    FROM distinct_basket_lines
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, count(*) / a.n AS support,
    count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
    count(*) / a.n / (a.holding / a.n * (b.holding / a.n)) AS lift
FROM lines a
JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.n
HAVING count(*) >= 2 AND count(*) * 2000 >= a.n
