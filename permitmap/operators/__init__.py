"""DataFrame -> DataFrame transforms that the jobs in ``permitmap.plans`` compose."""
