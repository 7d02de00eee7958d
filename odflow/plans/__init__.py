"""Transformations that build origin-destination network edges from pings."""
