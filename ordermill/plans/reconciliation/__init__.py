"""Reconciliation of checkouts, entered orders and the ERP."""
