FROM {{member_ways}} WHERE osm_id NOT IN (SELECT osm_id FROM {{direct_ways}})
