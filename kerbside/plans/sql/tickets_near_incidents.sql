-- include: tickets
-- include: incidents
WITH t AS (SELECT * FROM prepared WHERE status = 'approved' AND in_box AND created_utc IS NOT NULL),
pairs AS (
  SELECT i.id, t.severity,
    t.created_utc BETWEEN i.start_utc AND i.resolved_or_default AS during,
    t.created_utc BETWEEN i.start_utc - INTERVAL 168 HOUR AND i.resolved_or_default - INTERVAL 168 HOUR AS before
  FROM i_prepared i JOIN t ON 2 * 6367 * asin(sqrt(pow(sin(radians(t.latitude - i.latitude) / 2), 2)
      + cos(radians(i.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - i.longitude) / 2), 2))) <= 0.5
)
SELECT i.id, i.cause, i.grid_cell, i.start_utc, i.resolved_or_default AS end_utc,
  count(*) FILTER (WHERE during) AS n_during, coalesce(sum(severity) FILTER (WHERE during), 0) AS severity_during,
  count(*) FILTER (WHERE before) AS n_week_before
FROM i_prepared i LEFT JOIN pairs USING (id) WHERE i.in_box AND i.start_utc IS NOT NULL GROUP BY ALL
