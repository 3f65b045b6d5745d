"""Domain-independent DataFrame primitives that stay parallel under key skew."""
