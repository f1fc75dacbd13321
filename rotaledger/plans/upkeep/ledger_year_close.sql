SELECT * REPLACE (credit::DECIMAL(30, 2) AS credit, debit::DECIMAL(30, 2) AS debit),
       NULL::BIGINT AS carried_count
FROM running_account
WHERE transaction_date IS NULL OR transaction_date >= TIMESTAMP '2024-01-01'
UNION ALL
SELECT NULL, group_id, member_id, ticket_no, tkt_suffix, TIMESTAMP '2024-01-01',
       greatest(balance, 0)::DECIMAL(30, 2), greatest(-balance, 0)::DECIMAL(30, 2), 1, NULL, entries
FROM (SELECT group_id, member_id, ticket_no, tkt_suffix, count(*) AS entries,
             sum(coalesce(credit, 0) - coalesce(debit, 0)) AS balance
      FROM running_account
      WHERE is_active = 1 AND transaction_date < TIMESTAMP '2024-01-01'
      GROUP BY ALL)
