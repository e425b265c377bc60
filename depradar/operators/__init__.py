"""DataFrame operators: response validation, manifest flattening, graph build, crawl,
advisory normalisation and incremental sync, typed silver reads and sketches."""
