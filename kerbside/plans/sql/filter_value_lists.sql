-- include: dashboard
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS position, value
FROM (
  SELECT DISTINCT 'vehicle_type' AS list_name, vehicle_type AS value FROM d_tickets WHERE vehicle_type IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'police_station', police_station FROM d_tickets WHERE police_station IS NOT NULL
)
