"""Data I/O: input schemas, table readers, output folders and scratch space."""
