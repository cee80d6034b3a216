-- Every place with its region, which outside NA is the territory.
SELECT DISTINCT territory, country, state,
    if(territory = 'NA', country || '-' || state, territory) AS region
FROM order_lines
