SELECT member_id, count(*) AS entry_count,
       sum(if(group_id = -1, 0, net))::DECIMAL(30, 2) AS allocated_balance,
       sum(if(group_id = -1, net, 0))::DECIMAL(30, 2) AS unallocated_balance,
       max(transaction_date) AS last_transaction
FROM (${active_entries})
WHERE member_id IS NOT NULL
GROUP BY member_id
