SELECT raw_trips, trusted_trips FROM losses
