"""Models fitted to historical data: actual step durations, demand forecasts, late orders and team recommendations."""
