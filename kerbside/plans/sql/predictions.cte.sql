p_rows AS (
  SELECT DISTINCT ON (row_id, variant, model) * FROM predictions
),
p_reg AS (
  SELECT variant, model, count(*) AS n,
    CASE WHEN sum(pow(y_reg - ym, 2)) = 0 THEN CASE WHEN sum(pow(y_reg - pred_reg, 2)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum(pow(y_reg - pred_reg, 2)) / sum(pow(y_reg - ym, 2)) END AS r2,
    sqrt(avg(pow(y_reg - pred_reg, 2))) AS rmse, avg(abs(y_reg - pred_reg)) AS mae, avg(pow(y_reg - pred_reg, 2)) AS mse,
    100 * avg(abs(y_reg - pred_reg) / y_reg) FILTER (WHERE y_reg > 0) AS mape_nonzero
  FROM (SELECT *, avg(y_reg) OVER (PARTITION BY variant, model) AS ym FROM p_rows WHERE pred_reg IS NOT NULL)
  GROUP BY variant, model
),
p_cls AS (
  SELECT variant, model, n, tp, fp, fn, tn,
    coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
  FROM (SELECT variant, model, count(*) AS n,
          count(*) FILTER (WHERE y_cls = 1 AND pred_cls = 1) AS tp, count(*) FILTER (WHERE y_cls <> 1 AND pred_cls = 1) AS fp,
          count(*) FILTER (WHERE y_cls = 1 AND pred_cls <> 1) AS fn, count(*) FILTER (WHERE y_cls <> 1 AND pred_cls <> 1) AS tn
        FROM p_rows GROUP BY variant, model)
),
p_auc AS (
  SELECT p.variant, p.model, count(*) FILTER (WHERE p.y_cls = 1) AS n_pos, count(*) FILTER (WHERE p.y_cls <> 1) AS n_neg,
    CASE WHEN count(*) FILTER (WHERE p.y_cls = 1) = 0 OR count(*) FILTER (WHERE p.y_cls <> 1) = 0 THEN 0.5
    ELSE (SELECT sum(CASE WHEN a.prob_cls > b.prob_cls THEN 1.0 WHEN a.prob_cls = b.prob_cls THEN 0.5 ELSE 0.0 END)
          FROM p_rows a JOIN p_rows b ON a.variant = b.variant AND a.model = b.model
          WHERE a.variant = p.variant AND a.model = p.model AND a.y_cls = 1 AND b.y_cls <> 1)
         / (count(*) FILTER (WHERE p.y_cls = 1) * count(*) FILTER (WHERE p.y_cls <> 1)) END AS roc_auc
  FROM p_rows p GROUP BY p.variant, p.model
),
p_at_k AS (
  SELECT variant, model,
    coalesce(count(*) FILTER (WHERE rk <= 100 AND y_cls = 1) / nullif(least(100, count(*)), 0), 0.0) AS p_at_100,
    coalesce(count(*) FILTER (WHERE rk <= 500 AND y_cls = 1) / nullif(least(500, count(*)), 0), 0.0) AS p_at_500,
    coalesce(count(*) FILTER (WHERE rk <= 100 AND y_cls = 1) / nullif(count(*) FILTER (WHERE y_cls = 1), 0), 0.0) AS r_at_100
  FROM (SELECT *, row_number() OVER (PARTITION BY variant, model ORDER BY prob_cls DESC, row_id) AS rk FROM p_rows)
  GROUP BY variant, model
),
p_board_cls AS (
  SELECT c.variant, CAST(row_number() OVER (PARTITION BY c.variant ORDER BY c.f1 DESC, c.model) AS INTEGER) AS place, c.model,
    c.f1, a.roc_auc, k.p_at_100, k.p_at_500, k.r_at_100, c.accuracy, c.precision, c.recall
  FROM p_cls c JOIN p_auc a USING (variant, model) JOIN p_at_k k USING (variant, model)
),
