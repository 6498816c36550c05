-- include: grid
SELECT * FROM g_bin_rate
