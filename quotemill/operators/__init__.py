"""General-purpose DataFrame operators designed to handle skewed keys."""
