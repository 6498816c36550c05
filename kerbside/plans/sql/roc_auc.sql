-- include: predictions
SELECT * FROM p_auc
