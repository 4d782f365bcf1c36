"""Domain-independent DataFrame operators. Each stays distributed under key skew."""
