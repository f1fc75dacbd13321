WITH lines AS (
  SELECT l_orderkey AS order_id, coalesce(l_extendedprice, 0) AS price,
         coalesce(l_discount, 0) AS discount, coalesce(l_tax, 0) AS tax
  FROM lineitem
), components (order_id, seq, component, amount) AS (
  SELECT order_id, 1, 'sub_total', sum(price) FROM lines GROUP BY order_id
  UNION ALL
  SELECT order_id, 2, 'discount', 0 - sum(price * discount) FROM lines GROUP BY order_id
  UNION ALL
  SELECT order_id, 3, 'tax', sum(price * (1 - discount) * tax) FROM lines GROUP BY order_id
)
SELECT *, sum(amount) OVER (PARTITION BY order_id ORDER BY seq) AS running_total
FROM components
