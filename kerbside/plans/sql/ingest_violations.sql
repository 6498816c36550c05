-- include: tickets
SELECT * FROM prepared
