"""DataFrame operators: graph building, matrix algebra, ranking and selection."""
