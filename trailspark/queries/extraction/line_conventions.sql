-- Each line with, per colour, what each tagging convention says on its own.
SELECT *, [{
    colour: c.name,
    kct: c.kct,
    explicit: coalesce(c.kct, c.slovak),
    marked: CASE
        WHEN marked_trail = c.name AND route <> 'bicycle' THEN 'yes'
        WHEN marked_trail = c.name AND route = 'bicycle' AND c.name <> 'red' THEN 'bicycle'
    END,
    symbol: CASE
        WHEN starts_with(osmc_symbol, c.name || ':white:' || c.name || '_') THEN
            MAP {
                'bar': 'yes', 'circle': 'yes', 'corner': 'yes', 'backslash': 'learning', 'L': 'ruin',
                'triangle': 'peak', 'bowl': 'spring', 'turned_T': 'interesting_object', 'dot': 'horse'
            }[osmc_symbol[2 * length(c.name) + 9:]]
        WHEN osmc_symbol = format('{0}:orange:{0}_bar', replace(c.name, 'yellow', 'white')) THEN 'bicycle'
        WHEN osmc_symbol = format('{0}:yellow:{0}_bar', replace(c.name, 'yellow', 'white')) THEN 'ski'
    END,
    named: CASE
        WHEN colour IN (c.name, c.code, lower(c.code)) AND route IS NOT NULL
        THEN if(route = 'bicycle', 'bicycle', 'yes')
    END
} FOR c IN [
    {name: 'yellow', code: '#FFFF00', kct: kct_yellow, slovak: marked_trail_yellow},
    {name: 'red', code: '#FF0000', kct: kct_red, slovak: marked_trail_red},
    {name: 'green', code: '#00FF00', kct: kct_green, slovak: marked_trail_green},
    {name: 'blue', code: '#0000FF', kct: kct_blue, slovak: marked_trail_blue},
    {name: 'black', code: '#000000', kct: kct_black, slovak: marked_trail_black}
]] AS says
FROM {{measured_lines}}
