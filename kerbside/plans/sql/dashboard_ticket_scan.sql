-- include: dashboard
SELECT * FROM d_tickets
