"""DataFrame operators used to build the networks and analyses."""
