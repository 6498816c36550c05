-- include: grid
SELECT * FROM g_active
