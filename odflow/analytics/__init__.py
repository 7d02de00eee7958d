"""Flow, device and data quality analytics built on the network operators."""
