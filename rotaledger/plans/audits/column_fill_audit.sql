-- For tables that are one file each.
WITH fills AS (
    UNPIVOT (SELECT 'auctions' AS t, '' AS p, count(*) AS n, count(COLUMNS(*)) FROM auctions)
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'auctions' AS t, 'bids.' AS p, count(*) AS n, count(COLUMNS(*))
             FROM (SELECT unnest(bids, recursive := true) FROM auctions))
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'payouts' AS t, '' AS p, count(*) AS n, count(COLUMNS(*)) FROM payouts)
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'receipts' AS t, '' AS p, count(*) AS n, count(COLUMNS(*)) FROM receipts)
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'running_account' AS t, '' AS p, count(*) AS n, count(COLUMNS(*))
             FROM running_account)
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'shop_requests' AS t, '' AS p, count(*) AS n, count(COLUMNS(*))
             FROM shop_requests)
        ON COLUMNS(* EXCLUDE (t, p, n))
    UNION ALL
    UNPIVOT (SELECT 'shop_requests' AS t, 'post.' AS p, count(*) AS n, count(COLUMNS(*))
             FROM (SELECT unnest(post, recursive := true) FROM shop_requests))
        ON COLUMNS(* EXCLUDE (t, p, n))
)
SELECT t AS table_name, p || name AS column_name, n AS value_count, n - value AS null_count,
       (n > 0 AND value = 0)::BIGINT AS blank_files
FROM fills
QUALIFY max(n) OVER (PARTITION BY t) > 0
