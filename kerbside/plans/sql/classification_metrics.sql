-- include: predictions
SELECT * FROM p_cls
