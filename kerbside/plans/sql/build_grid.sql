-- include: grid
SELECT * FROM g_dense
