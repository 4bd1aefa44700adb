SELECT id, x, y FROM {{placed_nodes}}
