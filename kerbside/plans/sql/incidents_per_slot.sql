-- include: incidents
SELECT * FROM i_per_slot
