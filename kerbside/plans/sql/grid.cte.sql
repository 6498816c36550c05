-- include: tickets
g_tickets AS (
  SELECT * FROM prepared WHERE status = 'approved' AND in_box
),
g_slot_counts AS (
  SELECT grid_cell, date, time_bin, count(*) AS violation_count, CAST(sum(severity) AS BIGINT) AS severity_sum
  FROM g_tickets WHERE date IS NOT NULL GROUP BY grid_cell, date, time_bin
),
g_station_freq AS (
  SELECT grid_cell, police_station, count(*) AS n FROM g_tickets WHERE police_station IS NOT NULL GROUP BY ALL
),
g_mode AS (
  SELECT grid_cell, police_station FROM g_station_freq
  QUALIFY row_number() OVER (PARTITION BY grid_cell ORDER BY n DESC, CAST(police_station AS BLOB)) = 1
),
g_active AS (
  SELECT c.grid_cell, c.n_tickets, c.latitude, c.longitude, coalesce(m.police_station, 'UNKNOWN') AS police_station
  FROM (SELECT grid_cell, count(*) AS n_tickets, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM g_tickets GROUP BY grid_cell HAVING count(*) >= 5) c
  LEFT JOIN g_mode m USING (grid_cell)
),
g_dates AS (
  SELECT DISTINCT date FROM g_tickets WHERE date IS NOT NULL AND grid_cell IN (SELECT grid_cell FROM g_active)
),
g_junctions AS (
  SELECT junction_name, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n_tickets
  FROM g_tickets WHERE junction_name IS NOT NULL GROUP BY junction_name
),
g_pairs AS (
  SELECT a.grid_cell, j.junction_name,
    2 * 6367 * asin(sqrt(pow(sin(radians(j.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(j.latitude)) * pow(sin(radians(j.longitude - a.longitude) / 2), 2))) AS d
  FROM g_active a CROSS JOIN g_junctions j
),
g_nearest AS (
  SELECT a.grid_cell, coalesce(p.d, 999.0) AS dist_to_nearest_junction, p.junction_name AS nearest_junction
  FROM g_active a LEFT JOIN (
    SELECT * FROM g_pairs QUALIFY row_number() OVER (PARTITION BY grid_cell ORDER BY d, junction_name) = 1
  ) p USING (grid_cell)
),
g_skeleton AS (
  SELECT a.grid_cell, d.date, b.time_bin
  FROM g_active a CROSS JOIN g_dates d CROSS JOIN (SELECT CAST(range AS INTEGER) AS time_bin FROM range(6)) b
),
g_counts AS (
  SELECT k.grid_cell, k.date, k.time_bin,
    coalesce(c.violation_count, 0) AS violation_count, CAST(coalesce(c.severity_sum, 0) AS DOUBLE) AS severity_sum
  FROM g_skeleton k LEFT JOIN g_slot_counts c USING (grid_cell, date, time_bin)
),
g_cell_stats AS (
  SELECT grid_cell, sum(violation_count) AS cell_total, avg(violation_count) AS historical_violation_rate
  FROM g_counts GROUP BY grid_cell
),
g_cell_rank AS (
  SELECT grid_cell, cell_total, historical_violation_rate,
    dense_rank() OVER (ORDER BY cell_total DESC) / max(r) OVER () AS grid_cell_rank
  FROM (SELECT *, dense_rank() OVER (ORDER BY cell_total DESC) AS r FROM g_cell_stats)
),
g_station_avg AS (
  SELECT police_station, avg(daily) AS station_avg_violations FROM (
    SELECT a.police_station, c.date, sum(c.violation_count) AS daily
    FROM g_counts c JOIN g_active a USING (grid_cell) GROUP BY a.police_station, c.date
  ) GROUP BY police_station
),
g_bin_rate AS (
  SELECT time_bin, avg(violation_count) AS time_bin_rate FROM g_counts GROUP BY time_bin
),
g_station_codes AS (
  SELECT police_station, CAST(row_number() OVER (ORDER BY CAST(police_station AS BLOB)) - 1 AS INTEGER) AS police_station_code
  FROM (SELECT DISTINCT police_station FROM g_active)
),
g_dense AS (
  SELECT c.grid_cell, c.date, c.time_bin, c.violation_count, c.severity_sum, a.latitude, a.longitude, a.police_station,
    s.police_station_code, CAST(isodow(c.date) - 1 AS INTEGER) AS dayofweek, CAST(month(c.date) AS INTEGER) AS month,
    c.time_bin * 4 AS hour_start,
    sin(2 * pi() * c.time_bin * 4 / 24) AS sin_hour, cos(2 * pi() * c.time_bin * 4 / 24) AS cos_hour,
    sin(2 * pi() * (isodow(c.date) - 1) / 7) AS sin_dow, cos(2 * pi() * (isodow(c.date) - 1) / 7) AS cos_dow,
    CAST(isodow(c.date) - 1 >= 5 AS INTEGER) AS is_weekend,
    r.historical_violation_rate, sa.station_avg_violations, r.grid_cell_rank, b.time_bin_rate,
    r.historical_violation_rate * b.time_bin_rate AS cell_time_interaction, n.dist_to_nearest_junction
  FROM g_counts c
  JOIN g_active a USING (grid_cell)
  JOIN g_station_codes s USING (police_station)
  JOIN g_cell_rank r USING (grid_cell)
  JOIN g_station_avg sa USING (police_station)
  JOIN g_bin_rate b USING (time_bin)
  JOIN g_nearest n USING (grid_cell)
),
g_threshold AS (
  SELECT 75.0 AS percentile, count(*) AS n_nonzero,
    quantile_cont(CAST(violation_count AS DOUBLE), 0.75) AS percentile_value,
    greatest(coalesce(quantile_cont(CAST(violation_count AS DOUBLE), 0.75), 1.0), 1.0) AS threshold
  FROM g_dense WHERE violation_count > 0
),
g_labelled AS (
  SELECT *,
    coalesce(lag(violation_count, 1) OVER w, 0)::DOUBLE AS lag_1d,
    coalesce(lag(violation_count, 2) OVER w, 0)::DOUBLE AS lag_2d,
    coalesce(lag(violation_count, 7) OVER w, 0)::DOUBLE AS lag_7d,
    coalesce(lag(violation_count, 14) OVER w, 0)::DOUBLE AS lag_14d,
    (coalesce(lag(violation_count, 1) OVER w, 0) + coalesce(lag(violation_count, 2) OVER w, 0) + coalesce(lag(violation_count, 3) OVER w, 0)) / 3.0 AS rolling_mean_3d,
    (coalesce(lag(violation_count, 1) OVER w, 0) + coalesce(lag(violation_count, 2) OVER w, 0) + coalesce(lag(violation_count, 3) OVER w, 0)
     + coalesce(lag(violation_count, 4) OVER w, 0) + coalesce(lag(violation_count, 5) OVER w, 0) + coalesce(lag(violation_count, 6) OVER w, 0)
     + coalesce(lag(violation_count, 7) OVER w, 0)) / 7.0 AS rolling_mean_7d,
    coalesce(lag(severity_sum, 1) OVER w, 0)::DOUBLE AS severity_sum_lag_1d,
    coalesce(lag(severity_sum, 2) OVER w, 0)::DOUBLE AS severity_sum_lag_2d,
    coalesce(lag(severity_sum, 7) OVER w, 0)::DOUBLE AS severity_sum_lag_7d,
    coalesce(lag(severity_sum, 14) OVER w, 0)::DOUBLE AS severity_sum_lag_14d,
    (coalesce(lag(severity_sum, 1) OVER w, 0) + coalesce(lag(severity_sum, 2) OVER w, 0) + coalesce(lag(severity_sum, 3) OVER w, 0)) / 3.0 AS severity_sum_rolling_mean_3d,
    (coalesce(lag(severity_sum, 1) OVER w, 0) + coalesce(lag(severity_sum, 2) OVER w, 0) + coalesce(lag(severity_sum, 3) OVER w, 0)
     + coalesce(lag(severity_sum, 4) OVER w, 0) + coalesce(lag(severity_sum, 5) OVER w, 0) + coalesce(lag(severity_sum, 6) OVER w, 0)
     + coalesce(lag(severity_sum, 7) OVER w, 0)) / 7.0 AS severity_sum_rolling_mean_7d,
    CAST(violation_count >= (SELECT threshold FROM g_threshold) AS INTEGER) AS is_hotspot
  FROM g_dense
  WINDOW w AS (PARTITION BY grid_cell, time_bin ORDER BY date)
),
g_lag_features AS (
  SELECT * FROM g_labelled
  WHERE violation_count > 0 OR lag_1d > 0 OR lag_2d > 0 OR lag_7d > 0 OR rolling_mean_7d > 0
),
