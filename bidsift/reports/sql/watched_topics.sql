-- The default watchlist, and for each search the awards that hold all its terms, or one row of nulls.
-- needs: listed_awards
SELECT keywords, listed_awards.*
FROM unnest(['road repair', 'bridge', 'water supply', 'school', 'hospital', 'cable', 'security', 'solar'])
    AS topics(keywords)
LEFT JOIN listed_awards
    ON list_bool_and([contains(lower(concat(title, ' ', description)), term) FOR term IN string_split(keywords, ' ')])
