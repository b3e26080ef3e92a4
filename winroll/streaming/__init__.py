"""Structured Streaming form of the combination rollup."""
