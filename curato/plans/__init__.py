"""Plans: datasets, checks, reports and analytics built on the source tables."""
