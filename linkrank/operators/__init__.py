"""Graph tables, ranking loops, orderings, comparisons and reports."""
