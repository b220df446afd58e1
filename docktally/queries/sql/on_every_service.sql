-- One copy of each parcel in $1 per service of the catalog.
SELECT * REPLACE (unnest((SELECT list(service) FROM carrier_services)) AS service) FROM $1
