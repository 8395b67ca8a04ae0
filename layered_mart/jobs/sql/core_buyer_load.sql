SELECT * EXCLUDE (buyer_id), false AS is_new FROM core_buyer
UNION ALL
SELECT DISTINCT buyer_src_id, 'N/A', 'N/A', TIMESTAMP '2025-01-01', true
FROM feed_lines ANTI JOIN core_buyer USING (buyer_src_id) WHERE buyer_src_id IS NOT NULL
