-- include: grid
SELECT split, count(*) AS n_rows, sum(is_hotspot) AS n_pos, count(*) - sum(is_hotspot) AS n_neg,
  (count(*) - sum(is_hotspot)) / greatest(sum(is_hotspot), 1) AS scale_pos_weight, sum(violation_count) AS total_count
FROM (SELECT *, CASE WHEN date < DATE '2024-03-01' THEN 'train' ELSE 'test' END AS split FROM g_lag_features)
GROUP BY split
