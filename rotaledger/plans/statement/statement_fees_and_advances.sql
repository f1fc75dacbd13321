WITH advanced AS (
  SELECT id AS holder_id, advance.inst_no
  FROM (SELECT id, unnest(advances) AS advance FROM holders)
  WHERE advance.is_active = 1 AND advance.advance_type = 'credit'
)
SELECT DISTINCT holder_id,
       coalesce(list_sum([f.amount FOR f IN late_fees IF f.fee_date <= DATE '2024-06-30']), 0)
         ::DECIMAL(30, 2) AS paid_interest,
       coalesce(inst_no, 0) AS advance_paid_due,
       coalesce(CASE WHEN w.auction_is_active = 1 THEN w.installno END, 0) AS payment_due
FROM (${statement_tickets})
LEFT JOIN advanced USING (holder_id)
LEFT JOIN (${winning_bids}) w USING (groupid, tktno, tkt_suffix)
