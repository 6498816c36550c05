-- include: tickets
SELECT id, dashboard_severity AS severity FROM tickets_all
