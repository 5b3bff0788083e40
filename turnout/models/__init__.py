"""Statistical models of attendance, fitted on the cluster."""
