SELECT (SELECT coalesce(max(transaction_id), 0) FROM core_fact)
           + row_number() OVER (ORDER BY order_dt, order_id, source_entity) AS transaction_id, *
FROM (SELECT order_src_id AS order_id, order_dt, source_entity
      FROM feed_lines WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
      EXCEPT SELECT order_id, order_dt, source_entity FROM core_fact)
