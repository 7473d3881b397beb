WITH purchases AS (
    SELECT DISTINCT user_id, eval_set, order_id, product_id
    FROM grocery_orders
    JOIN grocery_order_products USING (order_id)
), users AS (
    SELECT user_id, bool_or(eval_set = 'train') AS labelled,
        count(DISTINCT order_id) FILTER (eval_set = 'prior') AS past_orders
    FROM grocery_orders
    GROUP BY user_id
    HAVING bool_or(eval_set IN ('train', 'test'))
)
SELECT user_id, product_id, count(*) FILTER (eval_set = 'prior') AS times_bought,
    CASE WHEN NOT labelled THEN 'score' WHEN user_id % 5 = 0 THEN 'holdout' ELSE 'fit' END AS split,
    CASE WHEN labelled THEN bool_or(eval_set = 'train')::INT END AS label,
    times_bought / past_orders AS purchase_rate
FROM purchases
JOIN users USING (user_id)
GROUP BY user_id, product_id, labelled, past_orders
HAVING times_bought > 0
