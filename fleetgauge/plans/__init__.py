"""Query patterns that stay distributed on large tables with heavily skewed keys."""
