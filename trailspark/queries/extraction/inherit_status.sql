SELECT osm_id,
    max(complete) FILTER (complete = 'no') AS complete,
    max(abandoned) FILTER (abandoned = 'yes') AS abandoned
FROM {{membership_rows}}
GROUP BY osm_id
