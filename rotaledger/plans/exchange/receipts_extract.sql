SELECT groupid, count(*) AS receipt_count, count(*) FILTER (is_active = 1) AS active_count,
       sum(credit_value)::DECIMAL(30, 2) AS total_value, min(receipt_date) AS first_receipt,
       max(receipt_date) AS last_receipt, max(id) AS max_id
FROM receipts
GROUP BY groupid
