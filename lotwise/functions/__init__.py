"""Column expressions for units, durations and wall-clock time, plus the code values used in the tables."""
