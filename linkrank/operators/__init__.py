"""Single-pass transformations of triples, links and rank vectors."""
