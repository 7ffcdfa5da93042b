"""Readers that turn raw input tables into typed, validated frames, and sinks."""
