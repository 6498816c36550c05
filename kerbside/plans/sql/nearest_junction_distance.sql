-- include: grid
SELECT * FROM g_nearest
