"""DataFrame-to-DataFrame operators: rollups, slices, decoding, catalog, quality and reports."""
