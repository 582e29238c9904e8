"""Insurance jobs, implemented as DataFrame transformations."""
