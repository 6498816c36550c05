-- include: grid
SELECT * FROM g_slot_counts
