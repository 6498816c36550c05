-- include: predictions
SELECT * FROM p_at_k
