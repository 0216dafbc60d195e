"""Budget data mart: star schema tables, constraints, database load and dashboards."""
