-- include: incidents
SELECT * FROM i_prepared
