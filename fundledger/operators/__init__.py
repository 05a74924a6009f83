"""DataFrame operators: versions, ingest checks, ranking, trailing means, reshaping."""
