SELECT *
FROM (SELECT product_id, unnest(['sku', 'upc', 'ean', 'jan', 'isbn', 'mpn']) AS code_type,
             unnest([sku, upc, ean, jan, isbn, mpn]) AS code_value
      FROM shop_products)
WHERE replace(code_value, ' ', '') <> ''
