SELECT DISTINCT c_custkey AS customer_id, method_type, method_code, cost::DECIMAL(30, 2) AS cost
FROM customer
JOIN nation ON n_nationkey = c_nationkey
JOIN (VALUES ('shipping', 'flat', 1, 4.50), ('shipping', 'express', 1, 13.25),
             ('shipping', 'freight', 2, 31.00), ('shipping', 'pickup', 3, 0.00),
             ('payment', 'cash', 1, NULL), ('payment', 'invoice', 2, NULL),
             ('payment', 'wallet', 4, NULL)) methods (method_type, method_code, geo_zone, cost)
  ON geo_zone = n_regionkey
