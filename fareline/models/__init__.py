"""Statistical models of fares, durations, demand and faults. All are fitted by Spark jobs."""
