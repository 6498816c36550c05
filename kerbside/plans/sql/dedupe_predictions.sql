-- include: predictions
SELECT row_id, variant, model, grid_cell, date, time_bin, y_reg, pred_reg, y_cls, pred_cls, prob_cls FROM p_rows
