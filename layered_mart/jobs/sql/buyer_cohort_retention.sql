WITH buyers AS (
    SELECT buyer_id, date_trunc('quarter', min(order_dt))::DATE AS cohort_quarter,
           count(*) OVER (PARTITION BY cohort_quarter) AS cohort_size
    FROM mart_fact GROUP BY buyer_id
)
SELECT cohort_quarter, date_diff('quarter', cohort_quarter, order_dt)::INT AS quarters_since,
       count(DISTINCT buyer_id) AS active_buyers, sum(revenue)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT buyer_id) / max(cohort_size) AS retention
FROM mart_fact JOIN buyers USING (buyer_id) GROUP BY ALL
