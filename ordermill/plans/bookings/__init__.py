"""Bookings, cancellations, shipments and replacements derived from ERP lines."""
