WITH RECURSIVE supplies AS (
    SELECT DISTINCT product_src_id, supplier_id FROM core_product SEMI JOIN core_supplier USING (supplier_id)
), links AS (
    SELECT DISTINCT a.supplier_id, b.supplier_id AS other_id FROM supplies a JOIN supplies b USING (product_src_id)
), reached AS (
    SELECT supplier_id, supplier_id AS start_id FROM core_supplier
    WHERE supplier_id NOT IN (SELECT supplier_id FROM links WHERE other_id < supplier_id)
    UNION
    SELECT other_id, start_id FROM reached JOIN links USING (supplier_id)
), members AS (
    SELECT supplier_id, min(start_id) AS group_id FROM reached GROUP BY ALL
)
SELECT * FROM members
JOIN (SELECT group_id, count(DISTINCT supplier_id) AS group_size, count(DISTINCT product_src_id) AS group_products
      FROM members LEFT JOIN supplies USING (supplier_id) GROUP BY ALL) USING (group_id)
