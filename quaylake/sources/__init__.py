"""Reading tables and landing files; writing change logs, snapshots and partitions."""
