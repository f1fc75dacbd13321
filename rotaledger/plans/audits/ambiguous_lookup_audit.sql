WITH asked AS (
  SELECT 'start_date' AS lookup, g.id AS groupid, NULL::INTEGER AS tktno,
         NULL::VARCHAR AS tkt_suffix, len([s FOR s IN g.setups IF s.is_active = 1]) AS match_count
  FROM (${current_holders}) h
  JOIN chit_groups g ON g.id = h.groupid AND g.last_auction_date IS NOT NULL
  WHERE h.memberid IN (SELECT id FROM members)
  UNION ALL
  SELECT 'discount', groupid, tktno, tkt_suffix, count(*)
  FROM (${holder_progress}) h
  JOIN (${winning_bids}) USING (groupid, tktno, tkt_suffix)
  WHERE active_tkt = 1 AND auctiondate <= TIMESTAMP '2024-06-30'
    AND holder_id IN (SELECT holder_id FROM (${ticket_debit_credit}) WHERE payout IS NULL)
  GROUP BY holder_id, groupid, tktno, tkt_suffix
  UNION ALL
  SELECT 'transfer_date', h.groupid, h.tktno, h.tkt_suffix, count(*)
  FROM holders h
  JOIN transfers t ON t.groupid = h.groupid AND t.old_tktno = h.tktno AND t.tkt_suffix = h.tkt_suffix
  WHERE h.is_active = 1 AND t.is_active = 1
  GROUP BY h.id, h.groupid, h.tktno, h.tkt_suffix
  HAVING count(DISTINCT [t.newmem_joiningdate]) > 1
  UNION ALL
  SELECT 'percentage', groupid, tktno, tkt_suffix, count(*)
  FROM holders h JOIN holders twin USING (groupid, tktno, tkt_suffix)
  WHERE h.is_active = 1 AND h.active_tkt = 1 AND twin.active_tkt = 1
  GROUP BY h.id, groupid, tktno, tkt_suffix
  HAVING count(DISTINCT [twin.tkt_percentage]) > 1
)
SELECT *, count(*) AS holder_count FROM asked WHERE match_count > 1 GROUP BY ALL
