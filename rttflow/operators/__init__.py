"""DataFrame operators: joins, line normalization, dimensions, measures and ranking."""
