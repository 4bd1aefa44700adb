WITH both_variants AS (
    SELECT 'full' AS variant, osm_id, COLUMNS('^kct_(.*)') AS '\1' FROM {{full_track_rows}}
    UNION ALL BY NAME
    SELECT 'simple' AS variant, osm_id, COLUMNS('^kct_(.*)') AS '\1' FROM {{simple_track_rows}}
)
SELECT osm_id, colour,
    max(kind) FILTER (variant = 'full') AS full_value,
    max(kind) FILTER (variant = 'simple') AS simple_value,
    bool_or(variant = 'simple') AS in_simple
FROM both_variants UNPIVOT INCLUDE NULLS (kind FOR colour IN (yellow, red, green, blue, black))
GROUP BY osm_id, colour
HAVING bool_or(variant = 'full') AND full_value IS DISTINCT FROM simple_value
