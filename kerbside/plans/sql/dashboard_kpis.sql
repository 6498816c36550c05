-- include: dashboard
SELECT count(*) AS n_tickets, count(DISTINCT grid_cell) AS n_cells, (SELECT count(*) FROM incidents) AS n_incidents
FROM d_tickets WHERE dow IS NOT NULL
