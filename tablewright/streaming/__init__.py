"""Durable, restartable sinks and stateful operators for Structured Streaming."""
