-- include: predictions
SELECT * FROM p_board_cls
