"""Spark jobs that predict tool rental durations and machine component failures."""
