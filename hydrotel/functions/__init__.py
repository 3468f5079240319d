"""Column -> Column functions of the telemetry model."""
