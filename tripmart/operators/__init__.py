"""DataFrame -> DataFrame operators: landings, cleaning, validation, enrichment, marts, reports, layout."""
