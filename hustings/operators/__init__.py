"""DataFrame -> DataFrame building blocks of the election workload."""
