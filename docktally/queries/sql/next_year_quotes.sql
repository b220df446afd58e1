WITH changed AS (FROM @with_next_year_terms(shipped_parcels, 'all'))
FROM @with_quote(changed)
