"""Column expressions for geometry, unit conversion, speed zones and feed text parsing."""
