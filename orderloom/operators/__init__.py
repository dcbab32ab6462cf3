"""Reusable DataFrame transformations, all compatible with ``DataFrame.transform``."""
