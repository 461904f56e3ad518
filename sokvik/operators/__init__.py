"""DataFrame operators: ingest, the search index and its upkeep, matching, facets and results."""
