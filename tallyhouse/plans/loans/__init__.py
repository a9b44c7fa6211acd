"""Refill the source tables and rebuild the mart for loan deals, products and payment holidays."""
