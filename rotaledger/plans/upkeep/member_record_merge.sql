WITH keyed AS (
  SELECT *, regexp_replace(mapped_phone, '[^0-9]', '', 'g') AS phone,
         regexp_replace(trim(lower(member_name), ' '), ' +', ' ', 'g') AS name
  FROM members
), records AS (
  SELECT id,
         if(len(phone) >= 7 AND trim(phone, phone[1]) != '' AND name != '' AND area_id IS NOT NULL,
            first(id) OVER (PARTITION BY phone, name, area_id
                            ORDER BY is_active IS DISTINCT FROM 1, id), id) AS member_id,
         (SELECT count(*) FROM holders WHERE memberid = keyed.id) AS holder_rows,
         (SELECT count(*) FROM transfers WHERE newmember_id = keyed.id) AS transfer_rows,
         (SELECT count(*) FROM running_account e WHERE e.member_id = keyed.id) AS ledger_rows,
         (SELECT sum(net) FROM (${active_entries}) e WHERE e.member_id = keyed.id) AS balance
  FROM keyed
)
SELECT member_id, member_name, count(*) - 1 AS merged_count,
       sum(holder_rows)::BIGINT AS holder_rows, sum(transfer_rows)::BIGINT AS transfer_rows,
       sum(ledger_rows)::BIGINT AS ledger_rows, coalesce(sum(balance), 0)::DECIMAL(30, 2) AS balance
FROM records
JOIN members ON members.id = member_id
GROUP BY member_id, member_name
