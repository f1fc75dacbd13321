SELECT holder_id, groupno, fcno, gross_added::DECIMAL(30, 6) AS added,
       gross_opening::DECIMAL(30, 6) AS prev_bal, paid,
       greatest(gross_added + gross_opening - paid, 0)::DECIMAL(30, 6) AS balance
FROM (${ticket_movements})
