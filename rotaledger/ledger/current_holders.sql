-- Holder rows that are neither former nor soft-deleted.
SELECT * FROM (${holder_rows}) WHERE is_active = 1 AND active_tkt = 1
