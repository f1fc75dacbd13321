WITH money (source_table, dated, groupid, lacks_key, lacks_amount, in_order, amount) AS (
  SELECT 'receipts', receipt_date, groupid, groupid IS NULL OR tktno IS NULL OR tkt_suffix IS NULL,
         credit_value IS NULL, installfrom <= installto, credit_value
  FROM receipts
  UNION ALL
  SELECT 'payouts', payout_date, groupid, groupid IS NULL OR tktno IS NULL OR tkt_suffix IS NULL,
         debit_value IS NULL, true, debit_value
  FROM payouts
  UNION ALL
  SELECT 'running_account', transaction_date, nullif(group_id, -1),
         group_id IS NULL OR member_id IS NULL
           OR (group_id <> -1 AND (ticket_no IS NULL OR tkt_suffix IS NULL)),
         credit IS NULL AND debit IS NULL, true, coalesce(credit, 0) - coalesce(debit, 0)
  FROM running_account
)
SELECT source_table, date_trunc('month', dated)::DATE AS month_start,
       CASE WHEN dated IS NULL THEN 'no_date'
            WHEN lacks_key THEN 'no_key'
            WHEN groupid IS NOT NULL AND groupid NOT IN (SELECT id FROM chit_groups)
              THEN 'unknown_group'
            WHEN lacks_amount THEN 'no_amount'
            ELSE if(in_order, 'loaded', 'bad_range') END AS outcome,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS amount
FROM money
GROUP BY ALL
