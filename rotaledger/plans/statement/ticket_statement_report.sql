SELECT start_date, ticket_label, memberid AS member_id, groupid AS group_id, holder_id, member_name,
       groupno AS group_no, branch_name AS office_branch_name, area_id, area_name, paid_through,
       debit_value, divi, tkt_suffix, tkt_percentage, credit_v, val, first_auction_at,
       last_auction_at, is_member_transfer, debit, credit, dividend,
       coalesce(total_late_days, 0) AS total_late_days,
       coalesce(total_interest, 0) AS total_interest, paid_interest, advance_paid_due, payment_due
FROM (${statement_tickets})
JOIN (${statement_position}) USING (holder_id)
JOIN (${statement_dates}) USING (holder_id)
JOIN (${statement_fees_and_advances}) USING (holder_id)
LEFT JOIN (${statement_late_interest}) USING (groupid, memberid, tktno, tkt_suffix)
