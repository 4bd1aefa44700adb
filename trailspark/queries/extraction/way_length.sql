-- Expression: the planar length of `way`.
coalesce(list_sum([sqrt((way[i + 1].x - way[i].x) ^ 2 + (way[i + 1].y - way[i].y) ^ 2) FOR i IN range(1, len(way))]), 0)
