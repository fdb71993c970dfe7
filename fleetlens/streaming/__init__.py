"""The telemetry job as Structured Streaming queries."""
