SELECT holder_id, area_id, fcno, member_id, member_name, mapped_phone, groupid, groupno, tktno,
       duration, pot::DECIMAL(30, 2) AS pot, share::DECIMAL(30, 6) AS share,
       net_added::DECIMAL(30, 6) AS added, net_opening::DECIMAL(30, 6) AS prev_bal, paid,
       greatest(net_added + net_opening - paid, 0)::DECIMAL(30, 6) AS balance,
       dividend::DECIMAL(30, 6) AS dividend, net_pending::DECIMAL(30, 6) AS pending_due,
       pending_label, prize_status, running_bal, running_bal_value
FROM (${ticket_movements})
JOIN (${pending_installment_status}) USING (holder_id)
LEFT JOIN (
  SELECT group_id AS groupid, ticket_no AS tktno, tkt_suffix, member_id,
         sum(net)::DECIMAL(30, 2) AS running_bal,
         sum(if(transaction_date <= TIMESTAMP '2024-06-30', net, 0))::DECIMAL(30, 2)
           AS running_bal_value
  FROM (${active_entries})
  GROUP BY ALL
) USING (groupid, tktno, tkt_suffix, member_id)
