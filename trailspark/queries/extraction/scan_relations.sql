SELECT id, array_to_string(r.parts, ',') AS parts, coalesce(len(r.parts), 0)::INT AS n_parts FROM planet_osm_rels r
