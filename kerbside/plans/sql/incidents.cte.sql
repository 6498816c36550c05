i_tokens AS (
  SELECT id, latitude, longitude,
    CASE WHEN start_datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE start_datetime END AS start_datetime,
    CASE WHEN resolved_datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE resolved_datetime END AS resolved_datetime,
    CASE WHEN event_cause IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE event_cause END AS event_cause
  FROM incidents
),
i_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(\+00:00|Z)?')
         THEN try_cast(replace(regexp_replace(start_datetime, '(\+00:00|Z)$', ''), 'T', ' ') AS TIMESTAMP) END AS start_utc,
    CASE WHEN regexp_full_match(resolved_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(\+00:00|Z)?')
         THEN try_cast(replace(regexp_replace(resolved_datetime, '(\+00:00|Z)$', ''), 'T', ' ') AS TIMESTAMP) END AS resolved_utc,
    CAST(round_even(latitude * 1000, 0) / 1000 AS VARCHAR) || '_' || CAST(round_even(longitude * 1000, 0) / 1000 AS VARCHAR) AS grid_cell,
    coalesce(latitude BETWEEN 12.7 AND 13.4 AND longitude BETWEEN 77.3 AND 77.9, false) AS in_box
  FROM i_tokens WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
i_scan AS (
  SELECT id, latitude, longitude, start_utc, resolved_utc, start_datetime,
    CAST(start_utc + INTERVAL 330 MINUTE AS DATE) AS date,
    CAST(hour(start_utc + INTERVAL 330 MINUTE) AS INTEGER) AS hour,
    CAST(hour(start_utc + INTERVAL 330 MINUTE) // 4 AS INTEGER) AS time_bin,
    grid_cell, in_box, event_cause
  FROM i_parsed
),
i_prepared AS (
  SELECT id, latitude, longitude, start_utc, resolved_utc,
    coalesce(resolved_utc, start_utc + INTERVAL 4 HOUR) AS resolved_or_default,
    date, time_bin, grid_cell, in_box, coalesce(event_cause, '') AS cause
  FROM i_scan WHERE start_datetime IS NOT NULL
),
i_per_cell AS (
  SELECT grid_cell, count(*) AS n_incidents,
    count(*) FILTER (WHERE contains(lower(cause), 'vehicle breakdown')) AS n_vehicle_breakdown,
    count(*) FILTER (WHERE contains(lower(cause), 'potholes')) AS n_potholes,
    count(*) FILTER (WHERE contains(lower(cause), 'construction')) AS n_construction,
    count(*) FILTER (WHERE contains(lower(cause), 'water logging')) AS n_water_logging,
    count(*) FILTER (WHERE contains(lower(cause), 'accident')) AS n_accident
  FROM i_prepared WHERE in_box GROUP BY grid_cell
),
i_per_slot AS (
  SELECT grid_cell, date, time_bin, count(*) AS n_incidents
  FROM i_prepared WHERE in_box AND date IS NOT NULL GROUP BY ALL
),
