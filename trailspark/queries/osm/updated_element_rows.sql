-- The elements that exist after the feed. At equal versions the extract wins.
FROM (
    SELECT *, false AS changed FROM {{element_rows}}
    UNION ALL BY NAME
    SELECT * RENAME (element_id AS id), true AS changed FROM {{winning_change_rows}}
)
QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC, changed) = 1
    AND change_type IS DISTINCT FROM 'delete'
