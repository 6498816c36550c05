-- include: predictions
SELECT variant, CAST(row_number() OVER (PARTITION BY variant ORDER BY r2 DESC, model) AS INTEGER) AS place, model, r2, rmse, mae, mse, mape_nonzero
FROM p_reg
