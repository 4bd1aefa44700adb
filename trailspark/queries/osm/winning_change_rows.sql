-- Each edited element's winning change.
FROM osm_changes
QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, change_id DESC) = 1
