-- include: grid
SELECT * FROM g_lag_features
