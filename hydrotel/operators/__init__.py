"""DataFrame -> DataFrame operators of the telemetry model."""
