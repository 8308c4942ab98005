"""Accessory sales performance by designer, and accessory recommendations."""
