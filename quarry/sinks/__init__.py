"""Writers: table replace and append, run-partitioned tables, and delimited text that round-trips exactly."""
