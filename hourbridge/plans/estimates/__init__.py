"""Approximate queries with documented error bounds, computed from bounded-size sketches."""
