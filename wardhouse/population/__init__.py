"""Population health: registries, outreach lists, hospital episodes and approximate data profiling."""
