WITH newest AS (
  SELECT groupid, old_tktno AS tktno, tkt_suffix, newmember_id AS memberid,
         newmem_joiningdate::TIMESTAMP AS taken_over_at
  FROM transfers
  WHERE newmem_joiningdate IS NOT NULL
  QUALIFY row_number() OVER (ORDER BY newmem_joiningdate DESC, id DESC) = 1
)
SELECT holder_id,
       CASE WHEN last_auction_date IS NOT NULL
            THEN list_min([s.firstauctiondate FOR s IN setups IF s.is_active = 1])
       END AS start_date,
       CASE WHEN NOT is_complete THEN coalesce(taken_over_at, opening.auctiondate) END
         AS first_auction_at,
       CASE WHEN is_complete THEN closing.auctiondate END AS last_auction_at,
       (taken_over_at IS NOT NULL)::INTEGER AS is_member_transfer
FROM (${statement_tickets}) t
LEFT JOIN newest USING (groupid, tktno, tkt_suffix, memberid)
JOIN (${group_auction_progress}) p ON p.group_id = t.groupid
LEFT JOIN auctions opening ON opening.id = p.first_auction_id
LEFT JOIN auctions closing ON closing.id = p.last_auction_id
