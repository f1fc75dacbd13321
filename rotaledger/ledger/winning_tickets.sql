-- Dated active auctions with each distinct ticket that won them.
SELECT DISTINCT auction_id, groupid, tktno, tkt_suffix, installno, auctiondate
FROM (${winning_bids})
WHERE auction_is_active = 1 AND auctiondate IS NOT NULL
  AND groupid IS NOT NULL AND tktno IS NOT NULL AND tkt_suffix IS NOT NULL
