-- Every place with its region, which outside NA is the country.
SELECT DISTINCT territory, country, state,
    if(territory = 'NA', country || '-' || state, country) AS region
FROM order_lines
