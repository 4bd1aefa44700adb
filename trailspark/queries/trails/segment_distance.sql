-- Expression: the distance from x, y to the segment x0, y0, x1, y1.
CASE
    WHEN (x - x0) * (x1 - x0) + (y - y0) * (y1 - y0) <= 0 THEN sqrt((x - x0) ^ 2 + (y - y0) ^ 2)
    WHEN (x - x1) * (x0 - x1) + (y - y1) * (y0 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
    ELSE abs((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)) / sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2)
END
