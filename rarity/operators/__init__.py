"""DataFrame-to-DataFrame operators: grid, exact neighbours, k-center, frequent items."""
