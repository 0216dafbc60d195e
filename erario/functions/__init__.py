"""Column expressions for text, codes, numbers and dates. Each accepts a Column or a column name."""
