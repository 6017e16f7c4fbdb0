"""Storage layer: output tables with atomic commits, and shared scratch space."""
