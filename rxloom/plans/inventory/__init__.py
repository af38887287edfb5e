"""Pharmacy inventory: the monthly report and validation of site-reported stock."""
