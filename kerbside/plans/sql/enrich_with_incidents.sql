-- include: grid
-- include: incidents
SELECT g.*,
  coalesce(c.n_incidents, 0) AS total_historical_events,
  coalesce(s.n_incidents, 0) AS active_event_count,
  coalesce(c.n_vehicle_breakdown, 0) AS event_count_vehicle_breakdown,
  coalesce(c.n_potholes, 0) AS event_count_potholes,
  coalesce(c.n_construction, 0) AS event_count_construction,
  coalesce(c.n_water_logging, 0) AS event_count_water_logging,
  coalesce(c.n_accident, 0) AS event_count_accident
FROM g_lag_features g
LEFT JOIN i_per_cell c USING (grid_cell)
LEFT JOIN i_per_slot s USING (grid_cell, date, time_bin)
