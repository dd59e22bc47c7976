"""Domain-agnostic DataFrame operators for windowing, ranking, ordering and late data."""
