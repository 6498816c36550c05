-- include: tickets
SELECT id, severity FROM tickets_all
