WITH planet_osm_rels AS {{imported_relation_rows}}
FROM {{scan_relations}}
