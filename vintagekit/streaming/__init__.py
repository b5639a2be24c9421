"""Structured Streaming: consume the control stream run by run with exactly-once effects."""
