-- include: grid
SELECT * FROM g_threshold
