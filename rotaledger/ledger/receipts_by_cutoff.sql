-- Active receipts dated by the default cutoff.
SELECT * FROM receipts WHERE is_active = 1 AND receipt_date <= TIMESTAMP '2024-06-30'
