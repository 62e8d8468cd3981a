"""Continuous processing of arriving readings with Structured Streaming."""
