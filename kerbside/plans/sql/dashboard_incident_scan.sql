-- include: dashboard
SELECT * FROM d_incidents
