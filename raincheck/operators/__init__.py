"""Domain-independent DataFrame operators: ordered scans, key operations, time grids and pivots."""
