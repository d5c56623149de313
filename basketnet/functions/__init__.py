"""Column expressions: item cleaning, rule metrics, text tokens and display labels."""
