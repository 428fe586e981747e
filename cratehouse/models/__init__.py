"""Statistical models of audio features and popularity, fitted on full tables."""
