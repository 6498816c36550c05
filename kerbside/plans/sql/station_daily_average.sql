-- include: grid
SELECT * FROM g_station_avg
