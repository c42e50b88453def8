"""DataFrame transforms: change-feed decoding, routing, keyed merges, event parsing."""
