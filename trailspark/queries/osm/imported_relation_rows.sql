-- The imported relation table.
SELECT DISTINCT id, coalesce([m.ref FOR m IN members IF m.type = 'way'], []) AS parts FROM osm_relations
