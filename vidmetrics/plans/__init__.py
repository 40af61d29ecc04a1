"""Jobs that maintain the snapshot table. Each builds one query plan for all channels and writes the result."""
