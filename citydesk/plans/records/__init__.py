"""Full-history exports and summaries of the city tables."""
