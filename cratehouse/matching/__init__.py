"""Record linkage: fuzzy joins between catalogues, and clustering of records that refer to the same entity."""
