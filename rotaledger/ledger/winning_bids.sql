-- Active winning bids with their auction, which may itself be inactive.
SELECT id AS auction_id, groupid, installno, auctiondate, is_active AS auction_is_active,
       bid.tktno, bid.tkt_suffix, bid.installno AS bid_installno, bid.maxaucdisc
FROM (SELECT *, unnest(bids) AS bid FROM auctions)
WHERE bid.is_active = 1 AND bid.is_prizedmember = 1
