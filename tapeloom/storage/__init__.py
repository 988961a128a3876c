"""Storage layer: catalog tables, the warehouse built on them, and shared scratch space."""
