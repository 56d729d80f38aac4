"""DataFrame operators of the link-analysis workload."""
