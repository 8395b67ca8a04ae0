SELECT *, (rank() OVER (PARTITION BY supplier_country ORDER BY profit DESC))::INT AS profit_rank
FROM (
    SELECT supplier_id, supplier_name, supplier_country, supplier_rating, count(fact_id) AS fact_rows,
           count(*) FILTER (revenue < 0) AS return_rows, count(DISTINCT buyer_id) AS buyers,
           coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit
    FROM core_supplier LEFT JOIN mart_fact USING (supplier_id) GROUP BY ALL
)
