WITH months AS (
    SELECT branch_id,
           unnest(generate_series(date_trunc('month', min(order_dt)), max(order_dt), INTERVAL 1 MONTH))::DATE AS order_month
    FROM mart_fact GROUP BY branch_id
), sums AS (
    SELECT m.*, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM months m LEFT JOIN mart_fact f ON f.branch_id = m.branch_id AND date_trunc('month', order_dt) = order_month
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER by_month AS prior_month_revenue, lag(revenue, 12) OVER by_month AS prior_year_revenue,
       (sum(revenue) OVER (PARTITION BY branch_id, year(order_month) ORDER BY order_month))::DECIMAL(20, 2)
           AS year_to_date_revenue
FROM sums WINDOW by_month AS (PARTITION BY branch_id ORDER BY order_month)
