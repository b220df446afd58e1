WITH copies AS (FROM @on_every_service(shipped_parcels)), termed AS (FROM @with_terms(copies))
FROM @with_quote(termed)
