"""Analysis jobs: per-group outlier detection, place and unit record linkage, and revenue models."""
