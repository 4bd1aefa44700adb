WITH edits AS (
    SELECT *, epoch_us(edited_at) - lag(epoch_us(edited_at)) OVER (PARTITION BY uid ORDER BY edited_at) AS pause
    FROM (SELECT DISTINCT ON (id) * FROM osm_nodes WHERE uid IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY uid ORDER BY edited_at) AS session FROM edits
)
SELECT uid, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(*) AS n_nodes,
    count(*) FILTER (cardinality(tags) > 0) AS n_tagged, count(DISTINCT changeset) AS n_changesets,
    min(lon) AS lon_min, min(lat) AS lat_min, max(lon) AS lon_max, max(lat) AS lat_max
FROM numbered
GROUP BY uid, session
