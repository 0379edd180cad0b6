"""DataFrame -> DataFrame operators: the changelog fold, the as-of enrichment and their helpers."""
