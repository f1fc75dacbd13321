SELECT month_start, groupid, count(*) AS receipt_count,
       count(DISTINCT group_member_id) AS payer_count,
       coalesce(sum(credit_value), 0)::DECIMAL(30, 2) AS collected,
       if(max(max(entered_at)) OVER (PARTITION BY month_start) >= TIMESTAMP '2024-07-01', 2, 1)
         AS revision
FROM (SELECT *, date_trunc('month', receipt_date)::DATE AS month_start FROM receipts)
WHERE is_active = 1 AND receipt_date IS NOT NULL
GROUP BY month_start, groupid
