"""Domain-independent, skew-aware DataFrame operators."""
