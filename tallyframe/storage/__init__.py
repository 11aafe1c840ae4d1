"""Storage layer: shared directories, atomic publishing and incrementally updated tables."""
