-- Active receipts that cover at least one installment of a ticket.
SELECT *
FROM receipts
WHERE is_active = 1 AND installfrom <= installto
  AND groupid IS NOT NULL AND tktno IS NOT NULL AND tkt_suffix IS NOT NULL
