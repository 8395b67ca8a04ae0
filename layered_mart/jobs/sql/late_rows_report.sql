SELECT source_entity, delivered_on, order_src_id, order_dt, watermark, (watermark - order_dt)::INT AS days_late,
       CASE WHEN days_late > 0 THEN 'source' ELSE 'clean' END AS stopped_at,
       EXISTS (SELECT 1 FROM delivered_orders e
               WHERE e.source_entity = o.source_entity AND e.order_src_id = o.order_src_id
                 AND e.delivered_on < o.delivered_on) AS seen_before,
       revenue
FROM delivered_orders o WHERE order_dt <= watermark
