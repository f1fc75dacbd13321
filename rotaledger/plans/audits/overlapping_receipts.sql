SELECT a.id AS first_id, b.id AS second_id,
       greatest(a.installfrom, b.installfrom) AS overlap_from,
       least(a.installto, b.installto) AS overlap_to,
       a.installfrom = b.installfrom AND a.installto = b.installto
         AND a.receipt_date IS NOT DISTINCT FROM b.receipt_date
         AND a.credit_value IS NOT DISTINCT FROM b.credit_value AS is_double_entry
FROM (${covering_receipts}) a
JOIN (${covering_receipts}) b USING (groupid, tktno, tkt_suffix)
WHERE a.id < b.id AND a.installfrom <= b.installto AND b.installfrom <= a.installto
