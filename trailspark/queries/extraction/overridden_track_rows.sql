-- The rows of the full trail table before grades are collapsed.
SELECT t.osm_id, t.way,
    unnest(if(i.network IS NULL,
        {route: t.route, name: t.name, ref: t.ref, network: t.network},
        {route: i.route, name: i.name, ref: i.ref, network: i.network})),
    coalesce(s.complete, t.complete) AS complete,
    coalesce(s.abandoned, t.abandoned) AS abandoned,
    coalesce(c.kct_yellow, t.kct_yellow) AS kct_yellow,
    coalesce(c.kct_red, t.kct_red) AS kct_red,
    coalesce(c.kct_green, t.kct_green) AS kct_green,
    coalesce(c.kct_blue, t.kct_blue) AS kct_blue,
    coalesce(c.kct_black, t.kct_black) AS kct_black,
    t.n_points, t.length_m
FROM {{unmerged_track_rows}} t
LEFT JOIN {{inherit_identity}} i USING (osm_id)
LEFT JOIN {{inherit_status}} s USING (osm_id)
LEFT JOIN {{inherit_colours}} c USING (osm_id)
