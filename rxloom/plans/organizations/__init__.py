"""Buyer entities: outlets, prescribers, and the organizations credited with their sales."""
