"""Video game sales analysis: data profiling, decision trees, sales tiers and association rules."""
