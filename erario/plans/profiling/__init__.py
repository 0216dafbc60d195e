"""Profile the raw datasets before any data quality rules are applied."""
