-- include: grid
WITH pos AS (
  SELECT grid_cell, date, time_bin, row_number() OVER (ORDER BY date, time_bin, grid_cell) - 1 AS position, count(*) OVER () AS n
  FROM g_lag_features WHERE date < DATE '2024-03-01'
), f AS (
  SELECT pos.*, fold, n // 4 AS s FROM pos CROSS JOIN (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 4)) folds
)
SELECT grid_cell, date, time_bin, position, fold,
  CASE WHEN position >= n - (4 - fold) * s THEN 'test' ELSE 'train' END AS role
FROM f WHERE n >= 4 AND position < n - (3 - fold) * s
