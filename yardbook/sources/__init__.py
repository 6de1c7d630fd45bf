"""Read input tables and persist outputs."""
