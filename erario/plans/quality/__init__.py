"""Data quality rules and scores for each dataset across the eight quality dimensions."""
