"""Readers for the typed archives, the raw topic records and the active-promo snapshot."""
