SELECT group_id, member_id, ticket_no, tkt_suffix, count(*) AS entry_count,
       sum(net)::DECIMAL(30, 2) AS balance, max(transaction_date) AS last_transaction,
       1 AS last_batch
FROM (${active_entries})
GROUP BY ALL
