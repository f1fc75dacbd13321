SELECT holder_id, first_pending, last_pending,
       if(first_pending = last_pending, first_pending::VARCHAR,
          first_pending || '-' || last_pending) AS pending_label,
       CASE WHEN last_pending = duration THEN 'Finished'
            WHEN EXISTS (SELECT 1
                         FROM (${winning_bids}) w
                         WHERE w.groupid = t.groupid AND w.tktno = t.tktno
                           AND w.tkt_suffix = t.tkt_suffix AND w.bid_installno > 0
                           AND w.auctiondate < TIMESTAMP '2024-07-01') THEN 'Prized'
            ELSE 'Not Prized' END AS prize_status
FROM (${ticket_movements}) t
