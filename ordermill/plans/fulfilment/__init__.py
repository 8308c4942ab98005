"""Fulfilment of approved orders: ERP submission, production and shipping."""
