-- Expression: the bounding box of `way`, as a struct.
{xmin: list_min([p.x FOR p IN way]), ymin: list_min([p.y FOR p IN way]),
 xmax: list_max([p.x FOR p IN way]), ymax: list_max([p.y FOR p IN way])}
