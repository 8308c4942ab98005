"""The sales funnel, from web sessions to sold opportunities."""
