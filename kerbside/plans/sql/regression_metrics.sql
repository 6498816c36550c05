-- include: predictions
SELECT * FROM p_reg
