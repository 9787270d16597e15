"""DataFrame-to-DataFrame transformations that never modify an environment."""
