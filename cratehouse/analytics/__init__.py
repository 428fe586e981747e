"""Descriptive analytics for tracks, genres, countries and artists."""
