-- Expression: the segments of `way`, as a list of structs.
[{x0: way[i].x, y0: way[i].y, x1: way[i + 1].x, y1: way[i + 1].y} FOR i IN range(1, len(way))]
