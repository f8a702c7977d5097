"""Statistical models of the funnel, each trained only on data loaded before a cutoff."""
