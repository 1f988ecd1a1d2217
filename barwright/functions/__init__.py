"""Column expressions for market time, strict parsing, test-symbol rules and trade IDs."""
