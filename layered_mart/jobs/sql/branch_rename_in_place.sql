SELECT branch_id, branch_src_id,
       CASE WHEN renamed THEN 'Branch ' || branch_src_id ELSE branch_name END AS branch_name, branch_region,
       CASE WHEN renamed THEN TIMESTAMP '2025-01-01' ELSE last_updated END AS last_updated, renamed,
       (SELECT count(*) FROM core_fact f WHERE f.branch_id = b.branch_id) AS fact_rows
FROM (SELECT *, branch_name = 'UNKNOWN' AS renamed FROM core_branch) b
