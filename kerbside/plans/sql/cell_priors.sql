-- include: grid
SELECT grid_cell, cell_total, historical_violation_rate, grid_cell_rank FROM g_cell_rank
