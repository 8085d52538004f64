"""Report transformations. Each takes input tables and returns one result table without writing it."""
