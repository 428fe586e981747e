"""DataFrame transformations that build and validate the warehouse layers."""
