-- include: grid
SELECT g.grid_cell, g.date, g.time_bin, g.violation_count,
  coalesce(l1.violation_count, 0)::DOUBLE AS lag_1d,
  coalesce(l2.violation_count, 0)::DOUBLE AS lag_2d,
  coalesce(l7.violation_count, 0)::DOUBLE AS lag_7d,
  coalesce(l14.violation_count, 0)::DOUBLE AS lag_14d,
  (SELECT coalesce(sum(x.violation_count), 0) FROM g_dense x WHERE x.grid_cell = g.grid_cell AND x.time_bin = g.time_bin AND x.date BETWEEN g.date - 3 AND g.date - 1) / 3.0 AS rolling_mean_3d,
  (SELECT coalesce(sum(x.violation_count), 0) FROM g_dense x WHERE x.grid_cell = g.grid_cell AND x.time_bin = g.time_bin AND x.date BETWEEN g.date - 7 AND g.date - 1) / 7.0 AS rolling_mean_7d,
  coalesce(l1.severity_sum, 0)::DOUBLE AS severity_sum_lag_1d,
  coalesce(l2.severity_sum, 0)::DOUBLE AS severity_sum_lag_2d,
  coalesce(l7.severity_sum, 0)::DOUBLE AS severity_sum_lag_7d,
  coalesce(l14.severity_sum, 0)::DOUBLE AS severity_sum_lag_14d,
  (SELECT coalesce(sum(x.severity_sum), 0) FROM g_dense x WHERE x.grid_cell = g.grid_cell AND x.time_bin = g.time_bin AND x.date BETWEEN g.date - 3 AND g.date - 1) / 3.0 AS severity_sum_rolling_mean_3d,
  (SELECT coalesce(sum(x.severity_sum), 0) FROM g_dense x WHERE x.grid_cell = g.grid_cell AND x.time_bin = g.time_bin AND x.date BETWEEN g.date - 7 AND g.date - 1) / 7.0 AS severity_sum_rolling_mean_7d,
  CAST(g.violation_count >= (SELECT threshold FROM g_threshold) AS INTEGER) AS is_hotspot
FROM g_dense g
LEFT JOIN g_dense l1 ON l1.grid_cell = g.grid_cell AND l1.time_bin = g.time_bin AND l1.date = g.date - 1
LEFT JOIN g_dense l2 ON l2.grid_cell = g.grid_cell AND l2.time_bin = g.time_bin AND l2.date = g.date - 2
LEFT JOIN g_dense l7 ON l7.grid_cell = g.grid_cell AND l7.time_bin = g.time_bin AND l7.date = g.date - 7
LEFT JOIN g_dense l14 ON l14.grid_cell = g.grid_cell AND l14.time_bin = g.time_bin AND l14.date = g.date - 14
WHERE g.violation_count > 0 OR coalesce(l1.violation_count, 0) > 0 OR coalesce(l2.violation_count, 0) > 0
   OR coalesce(l7.violation_count, 0) > 0
   OR (SELECT coalesce(sum(x.violation_count), 0) FROM g_dense x WHERE x.grid_cell = g.grid_cell AND x.time_bin = g.time_bin AND x.date BETWEEN g.date - 7 AND g.date - 1) > 0
