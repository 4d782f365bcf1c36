"""Price table validation and repair, and feed health monitoring."""
