SELECT request_id, trigger_no::INTEGER AS trigger_no, trigger_name, listener_code,
       row_number() OVER (PARTITION BY request_id, trigger_no ORDER BY sort_order, listener_code)
         ::INTEGER AS run_order
FROM (SELECT DISTINCT request_id, generate_subscripts(fired, 1) AS trigger_no,
             unnest(fired) AS trigger_name
      FROM shop_requests)
JOIN (VALUES ('trace', '*/before', 0), ('skin', 'view/*/before', 1),
             ('frame', 'view/frame/top/*', 1), ('basket', 'controller/basket/basket.add/before', 2),
             ('stock', 'model/stock/item/get_*/after', 3), ('saves', 'controller/*.save/*', 5))
       listeners (listener_code, pattern, sort_order)
  ON trigger_name GLOB pattern
