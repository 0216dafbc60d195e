"""Change tracking: upserts of later downloads into stored tables, and unit name history."""
