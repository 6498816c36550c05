-- include: tickets
SELECT id, reasons, updated_datetime FROM (
  SELECT id, updated_datetime,
    list_filter([
      CASE WHEN created_datetime IS NOT NULL AND created_utc IS NULL THEN 'bad_time' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates' END,
      CASE WHEN created_datetime IS NULL THEN 'missing_time' END,
      CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT in_box THEN 'outside_box' END
    ], lambda r: r IS NOT NULL) AS reasons
  FROM tickets_all
) WHERE len(reasons) > 0
