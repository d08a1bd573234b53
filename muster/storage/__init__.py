"""Storage for job results: versioned tables and the cluster's shared scratch folder."""
