-- include: grid
SELECT grid_cell, date, time_bin, is_hotspot,
  count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY is_hotspot)) AS weight
FROM g_lag_features WHERE date < DATE '2024-03-01'
