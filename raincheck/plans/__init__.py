"""Weather business logic as DataFrame transformations. Plans never modify tables."""
