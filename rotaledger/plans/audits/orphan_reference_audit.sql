-- A link is written as one text, which is null if any part of it is.
WITH tickets AS (
  SELECT groupid || '/' || tktno || '/' || tkt_suffix AS ticket,
         memberid || '/' || ticket AS account
  FROM holders
), links (check_name, link, found) AS (
  SELECT 'member_area', area_id::VARCHAR, area_id IN (SELECT id FROM areas) FROM members
  UNION ALL
  SELECT 'holder_member', memberid::VARCHAR, memberid IN (SELECT id FROM members) FROM holders
  UNION ALL
  SELECT 'holder_group', groupid::VARCHAR, groupid IN (SELECT id FROM chit_groups) FROM holders
  UNION ALL
  SELECT 'estimate_group', groupid::VARCHAR, groupid IN (SELECT id FROM chit_groups) FROM estimates
  UNION ALL
  SELECT 'auction_group', groupid::VARCHAR, groupid IN (SELECT id FROM chit_groups) FROM auctions
  UNION ALL
  SELECT 'transfer_holder', group_member_id::VARCHAR, group_member_id IN (SELECT id FROM holders)
  FROM transfers
  UNION ALL
  SELECT 'receipt_ticket', link, link IN (SELECT ticket FROM tickets)
  FROM (SELECT groupid || '/' || tktno || '/' || tkt_suffix AS link FROM receipts)
  UNION ALL
  SELECT 'payout_ticket', link, link IN (SELECT ticket FROM tickets)
  FROM (SELECT groupid || '/' || tktno || '/' || tkt_suffix AS link FROM payouts)
  UNION ALL
  SELECT 'ledger_member', member_id::VARCHAR, member_id IN (SELECT id FROM members)
  FROM running_account
  UNION ALL
  SELECT 'ledger_account', link, link IN (SELECT account FROM tickets)
  FROM (SELECT member_id || '/' || group_id || '/' || ticket_no || '/' || tkt_suffix AS link
        FROM running_account
        WHERE group_id IS DISTINCT FROM -1)
)
SELECT check_name, count(l.check_name) AS rows_checked,
       count(l.check_name) FILTER (link IS NULL) AS null_rows,
       count(link) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT link) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (SELECT unnest(['member_area', 'holder_member', 'holder_group', 'estimate_group',
                     'auction_group', 'transfer_holder', 'receipt_ticket', 'payout_ticket',
                     'ledger_member', 'ledger_account']) AS check_name)
LEFT JOIN links l USING (check_name)
GROUP BY check_name
