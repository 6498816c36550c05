v_tokens AS (
  SELECT id, latitude, longitude, updated_datetime,
    CASE WHEN created_datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE created_datetime END AS created_datetime,
    CASE WHEN validation_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE validation_status END AS validation_status,
    CASE WHEN violation_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE violation_type END AS violation_type,
    CASE WHEN police_station IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE police_station END AS police_station,
    CASE WHEN junction_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE junction_name END AS junction_name,
    CASE WHEN vehicle_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '#N/A') THEN NULL ELSE vehicle_type END AS vehicle_type
  FROM violations
),
v_latest AS (
  SELECT * FROM v_tokens QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_datetime DESC) = 1
),
v_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(\+00:00|Z)?')
         THEN try_cast(replace(regexp_replace(created_datetime, '(\+00:00|Z)$', ''), 'T', ' ') AS TIMESTAMP) END AS created_utc,
    CAST(round_even(latitude * 1000, 0) / 1000 AS VARCHAR) || '_' || CAST(round_even(longitude * 1000, 0) / 1000 AS VARCHAR) AS grid_cell,
    coalesce(latitude BETWEEN 12.7 AND 13.4 AND longitude BETWEEN 77.3 AND 77.9, false) AS in_box,
    lower(trim(coalesce(validation_status, 'unknown'))) AS status,
    CASE WHEN violation_type IS NULL THEN []
         WHEN json_valid(trim(violation_type)) AND json_type(trim(violation_type)) = 'ARRAY'
           THEN list_transform(json_transform(trim(violation_type), '["JSON"]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END)
         WHEN json_valid(trim(violation_type))
           THEN [CASE WHEN json_type(trim(violation_type)) = 'VARCHAR' THEN trim(violation_type)::JSON ->> '$' END]
         ELSE list_filter(list_transform(string_split(regexp_replace(violation_type, '[\[\]"'']', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '')
    END AS offence_names,
    list_filter(list_transform(string_split(regexp_replace(coalesce(violation_type, ''), '[\[\]"'']', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '') AS comma_names
  FROM v_latest
),
v_scored AS (
  SELECT *,
    created_utc + INTERVAL 330 MINUTE AS local_ts,
    coalesce(list_max(list_transform(offence_names, lambda n: CASE upper(trim(n))
        WHEN 'WRONG PARKING' THEN 3 WHEN 'NO PARKING' THEN 3 WHEN 'PARKING IN A MAIN ROAD' THEN 5
        WHEN 'PARKING NEAR ROAD CROSSING' THEN 5 WHEN 'PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC' THEN 4
        WHEN 'DOUBLE PARKING' THEN 5 WHEN 'PARKING OPPOSITE TO ANOTHER PARKED VEHICLE' THEN 4
        WHEN 'PARKING ON FOOTPATH' THEN 2 WHEN 'DEFECTIVE NUMBER PLATE' THEN 1 WHEN 'REFUSE TO GO FOR HIRE' THEN 1
        ELSE 1 END)), 1) AS severity,
    coalesce(list_max(list_transform(comma_names, lambda n: CASE upper(trim(n))
        WHEN 'WRONG PARKING' THEN 3 WHEN 'NO PARKING' THEN 3 WHEN 'PARKING IN A MAIN ROAD' THEN 5
        WHEN 'PARKING NEAR ROAD CROSSING' THEN 5 WHEN 'PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC' THEN 4
        WHEN 'DOUBLE PARKING' THEN 5 WHEN 'PARKING OPPOSITE TO ANOTHER PARKED VEHICLE' THEN 4
        WHEN 'PARKING ON FOOTPATH' THEN 2 WHEN 'DEFECTIVE NUMBER PLATE' THEN 1 WHEN 'REFUSE TO GO FOR HIRE' THEN 1
        ELSE 1 END)), 1) AS dashboard_severity
  FROM v_parsed
),
tickets_all AS (
  SELECT id, latitude, longitude, created_datetime, updated_datetime, validation_status, created_utc,
    CAST(local_ts AS DATE) AS date, CAST(hour(local_ts) AS INTEGER) AS hour,
    CAST(isodow(local_ts) - 1 AS INTEGER) AS dow, CAST(hour(local_ts) // 4 AS INTEGER) AS time_bin,
    grid_cell, in_box, status, CAST(severity AS INTEGER) AS severity, CAST(dashboard_severity AS INTEGER) AS dashboard_severity,
    police_station, junction_name, vehicle_type
  FROM v_scored
),
prepared AS (
  SELECT id, latitude, longitude, created_utc, date, hour, dow, time_bin, grid_cell, in_box, status, severity,
    police_station, junction_name, vehicle_type
  FROM tickets_all
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND created_datetime IS NOT NULL
),
