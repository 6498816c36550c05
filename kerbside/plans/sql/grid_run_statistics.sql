-- include: grid
SELECT
  (SELECT count(*) FROM g_tickets) AS approved_in_box,
  (SELECT count(*) FROM g_active) AS active_cells,
  (SELECT count(*) FROM g_dates) AS grid_dates,
  (SELECT count(*) FROM g_dense) AS grid_rows,
  (SELECT coalesce(sum(violation_count), 0) FROM g_dense) AS total_count,
  (SELECT threshold FROM g_threshold) AS hotspot_threshold,
  (SELECT count(*) FROM g_labelled WHERE is_hotspot = 1) AS hotspot_rows,
  (SELECT count(*) FROM g_lag_features) AS rows_kept,
  coalesce((SELECT count(*) FROM g_lag_features) / nullif((SELECT count(*) FROM g_dense), 0), 0.0) AS kept_share,
  coalesce((SELECT count(*) FROM g_labelled WHERE is_hotspot = 1) / nullif((SELECT count(*) FROM g_dense), 0), 0.0) AS hotspot_share
