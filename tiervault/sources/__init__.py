"""Table layout, committed folders and snapshot stores, landing files, clustered rewrites."""
