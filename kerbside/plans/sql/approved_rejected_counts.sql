-- include: tickets
SELECT status, count(*) AS n_tickets FROM prepared GROUP BY status
