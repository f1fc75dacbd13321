SELECT m.id AS member_id, m.area_id, coalesce(sum(e.net), 0)::DECIMAL(30, 2) AS "others",
       greatest(-coalesce(sum(e.net), 0), 0)::DECIMAL(30, 2) AS debit_others
FROM members m
LEFT JOIN (${active_entries}) e
  ON e.member_id = m.id AND e.group_id = -1 AND e.transaction_date <= TIMESTAMP '2024-06-30'
WHERE m.is_active = 1
  AND m.id IN (
    SELECT memberid
    FROM (${current_holders})
    WHERE groupid IN (SELECT id FROM chit_groups)
      AND groupid IN (SELECT groupid FROM estimates WHERE auctiondate <= DATE '2024-06-30'))
GROUP BY m.id, m.area_id
