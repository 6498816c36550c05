-- include: grid
SELECT * FROM g_junctions
