"""DataFrame-to-DataFrame operators of the signal workload."""
