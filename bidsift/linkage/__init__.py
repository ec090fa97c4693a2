"""Fuzzy record linkage of vendors and companies. Results are for review and never modify published tables."""
