"""DataFrame operators: baskets, rules, graphs, communities, enrichment, evidence and display."""
