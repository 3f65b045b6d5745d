"""Read-only snapshot reports for planners: demand, lots, materials, capacity and schedule."""
