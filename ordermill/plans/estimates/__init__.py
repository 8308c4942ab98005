"""Approximate aggregations using bounded-size sketches."""
