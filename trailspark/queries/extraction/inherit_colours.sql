SELECT osm_id,
    any_value(kct_yellow ORDER BY rel_id DESC, kct_yellow DESC) AS kct_yellow,
    any_value(kct_red ORDER BY rel_id DESC, kct_red DESC) AS kct_red,
    any_value(kct_green ORDER BY rel_id DESC, kct_green DESC) AS kct_green,
    any_value(kct_blue ORDER BY rel_id DESC, kct_blue DESC) AS kct_blue,
    any_value(kct_black ORDER BY rel_id DESC, kct_black DESC) AS kct_black
FROM {{membership_rows}}
GROUP BY osm_id
