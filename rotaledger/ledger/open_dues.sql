-- Dues that fell due by the default cutoff and were not paid by then.
SELECT *
FROM (${dues})
WHERE due_at <= TIMESTAMP '2024-06-30' AND (paid_at IS NULL OR paid_at > TIMESTAMP '2024-06-30')
