WITH sums AS (
    SELECT date_trunc('quarter', order_dt)::DATE AS order_quarter, product_src_id, sum(revenue)::DECIMAL(20, 2) AS revenue
    FROM mart_fact JOIN core_product USING (product_id) GROUP BY ALL
)
SELECT order_quarter, (row_number() OVER (quarter ORDER BY revenue DESC, product_src_id))::INT AS revenue_rank,
       product_src_id, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER quarter, 0)::DOUBLE AS revenue_share
FROM sums WINDOW quarter AS (PARTITION BY order_quarter)
QUALIFY revenue_rank <= 10
