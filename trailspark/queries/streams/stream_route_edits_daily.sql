SELECT rel_id, make_timestamp(epoch_us(edited_at))::DATE AS edit_day,
    count(DISTINCT (element_id, version)) AS n_edits, count(DISTINCT element_id) AS n_ways,
    count(DISTINCT element_id) FILTER (change_type = 'delete') AS n_deleted, count(DISTINCT uid) AS n_mappers
FROM osm_changes JOIN {{relation_member_rows}} m ON m.ref = element_id
WHERE element_type = 'way' AND m.type = 'way' AND m.tags['type'] = 'route'
GROUP BY ALL
