"""Article link graph construction and graph algorithms."""
