SELECT id_a, id_b, min(metres) AS metres, min(minutes) AS minutes
FROM near_rows
GROUP BY id_a, id_b
