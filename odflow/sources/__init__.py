"""Readers of ping archives, zone lists, catalogues and published networks."""
