-- Active running account entries with their net amount.
SELECT *, coalesce(credit, 0) - coalesce(debit, 0) AS net
FROM running_account
WHERE is_active = 1
