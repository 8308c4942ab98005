"""The product catalogue and its category tree."""
