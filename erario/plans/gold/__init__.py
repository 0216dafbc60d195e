"""Gold layer: repaired revenue joined to the registry and the survey."""
