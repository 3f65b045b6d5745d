"""Planning rules implemented as DataFrame transformations. None of them writes output tables."""
