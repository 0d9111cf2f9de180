"""Bounded-memory sketches and sampling for approximate queries."""
