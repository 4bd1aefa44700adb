-- The assembled ways with a style tag.
SELECT w.*, n_style_tags, closed AND has_area_tag AS is_polygon
FROM {{assembled_way_rows}} w JOIN {{styled_elements}} s ON s.id = w.id AND element_type = 'way'
