-- include: predictions
WITH rb AS (SELECT model, r2, rmse FROM p_reg WHERE variant = 'base'),
re AS (SELECT model, r2, rmse FROM p_reg WHERE variant = 'enhanced'),
cb AS (SELECT model, f1, roc_auc, p_at_100 FROM p_board_cls WHERE variant = 'base'),
ce AS (SELECT model, f1, roc_auc, p_at_100 FROM p_board_cls WHERE variant = 'enhanced'),
r AS (SELECT rb.model, rb.r2 AS r2_base, re.r2 AS r2_enhanced, rb.rmse AS rmse_base, re.rmse AS rmse_enhanced FROM rb JOIN re USING (model)),
c AS (SELECT cb.model, cb.f1 AS f1_base, ce.f1 AS f1_enhanced, cb.roc_auc AS roc_auc_base, ce.roc_auc AS roc_auc_enhanced,
        cb.p_at_100 AS p_at_100_base, ce.p_at_100 AS p_at_100_enhanced FROM cb JOIN ce USING (model))
SELECT coalesce(r.model, c.model) AS model, r2_base, r2_enhanced, rmse_base, rmse_enhanced, f1_base, f1_enhanced,
  roc_auc_base, roc_auc_enhanced, p_at_100_base, p_at_100_enhanced
FROM r FULL OUTER JOIN c ON r.model = c.model
