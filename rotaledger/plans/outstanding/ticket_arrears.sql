WITH unpaid AS (
  SELECT holder_id, count(*) AS lines, sum(amount) AS gross, sum(balance) AS net
  FROM (${unpaid_estimates})
  GROUP BY ALL
), tickets AS (
  SELECT h.id AS holder_id, m.area_id,
         (SELECT coalesce(sum(e.net), 0)
          FROM (${active_entries}) e
          WHERE e.group_id = h.groupid AND e.member_id = h.memberid AND e.ticket_no = h.tktno
            AND e.tkt_suffix = h.tkt_suffix AND e.group_id <> -1
            AND e.transaction_date <= TIMESTAMP '2024-06-30') AS funds
  FROM (${current_holders}) h
  JOIN members m ON m.id = h.memberid
  JOIN chit_groups g ON g.id = h.groupid AND g.is_finished = 0
  WHERE g.id IN (SELECT groupid FROM estimates WHERE auctiondate <= DATE '2024-06-30')
)
SELECT holder_id, area_id, coalesce(lines, 0) AS unpaid_count,
       coalesce(gross, 0)::DECIMAL(30, 6) AS amount, coalesce(net, 0)::DECIMAL(30, 6) AS balance,
       funds::DECIMAL(30, 2) AS running_bal, (coalesce(net, 0) - funds)::DECIMAL(30, 6) AS arrear
FROM tickets
LEFT JOIN unpaid USING (holder_id)
