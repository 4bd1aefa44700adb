-- Every member of every distinct relation.
SELECT id AS rel_id, tags, (generate_subscripts(members, 1) - 1)::INT AS pos, unnest(members, recursive := true)
FROM (SELECT DISTINCT ON (id) * FROM osm_relations)
