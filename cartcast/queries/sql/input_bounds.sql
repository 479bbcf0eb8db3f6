-- The bounds of the scaled slots of each vector.
SELECT level, lows::DOUBLE[] AS lows, highs::DOUBLE[] AS highs
FROM (
    VALUES
        ('user', [1, 0.007, 225, 0.015, 1540.256], [6305, 0.048, 2432.607, 0.061, 4209.32]),
        ('session', [8, 1, 0, 0, 0, 0, 0, 0, 0, 0], [11196, 115, 1, 4477, 5, 149, 40, 22, 118, 25]),
        ('hit', [0, 0, 0, 0, 0, 0, 0, 0], [1451, 2, 100, 1, 482, 1, 1, 1])
) AS bounds (level, lows, highs)
