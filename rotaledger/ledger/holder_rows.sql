-- All holder rows with their fraction of the ticket number.
SELECT *, CAST(tkt_percentage * 0.01 AS DECIMAL(20, 4)) AS pct FROM holders
