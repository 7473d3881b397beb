SELECT *, row_number() OVER ranking::INT AS revenue_rank,
    revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share,
    sum(revenue) OVER ranking::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT category_name, coalesce(sum(subtotal), 0)::DECIMAL(28, 2) AS revenue FROM sold_lines GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, category_name)
