SELECT dimension, src_id, min(delivered_on) AS first_delivered_on
FROM (SELECT 'product' AS dimension, product_src_id AS src_id, delivered_on
      FROM feed_lines ANTI JOIN core_product USING (product_src_id)
      UNION ALL SELECT 'buyer', buyer_src_id, delivered_on FROM feed_lines ANTI JOIN core_buyer USING (buyer_src_id)
      UNION ALL SELECT 'branch', branch_src_id, delivered_on FROM feed_lines ANTI JOIN core_branch USING (branch_src_id))
WHERE src_id IS NOT NULL GROUP BY ALL
