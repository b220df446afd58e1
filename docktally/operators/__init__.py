"""DataFrame transformations for ingestion, rating, auditing, rate shopping, packaging and reporting."""
