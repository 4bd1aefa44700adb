SELECT element_type, tag_key, count(*) AS n_elements, count(*) FILTER (is_kept) AS n_kept,
    count(DISTINCT tag_value) AS n_values, first(tag_value ORDER BY uses DESC, tag_value) AS top_value,
    max(uses) AS top_count
FROM (SELECT *, count(*) OVER (PARTITION BY element_type, tag_key, tag_value) AS uses FROM {{tag_rows}})
GROUP BY ALL
