-- include: dashboard
SELECT * FROM d_top5
