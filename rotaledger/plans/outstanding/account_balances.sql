SELECT b.*,
       EXISTS (SELECT 1
               FROM (${current_holders}) h
               WHERE h.groupid = b.group_id AND h.memberid = b.member_id
                 AND h.tktno = b.ticket_no AND h.tkt_suffix = b.tkt_suffix) AS has_current_holder
FROM (
  SELECT group_id, member_id, ticket_no, tkt_suffix,
         sum(if(transaction_date <= TIMESTAMP '2024-06-30', net, 0))::DECIMAL(30, 2)
           AS balance_at_cutoff,
         sum(net)::DECIMAL(30, 2) AS balance_total
  FROM (${active_entries})
  WHERE group_id <> -1
  GROUP BY ALL
) b
