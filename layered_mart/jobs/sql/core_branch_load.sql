SELECT branch_src_id,
       coalesce(branch_name, 'UNKNOWN') AS branch_name, coalesce(branch_region, 'UNKNOWN') AS branch_region,
       CASE WHEN mentioned THEN TIMESTAMP '2025-01-01' ELSE last_updated END AS last_updated,
       CASE WHEN branch_id IS NULL THEN TIMESTAMP '2025-01-01' ELSE insert_dt END AS insert_dt,
       CASE WHEN branch_id IS NULL THEN 'inserted' WHEN mentioned THEN 'touched' ELSE 'kept' END AS action
FROM core_branch
FULL JOIN (SELECT DISTINCT branch_src_id, true AS mentioned FROM feed_lines WHERE branch_src_id IS NOT NULL)
USING (branch_src_id)
