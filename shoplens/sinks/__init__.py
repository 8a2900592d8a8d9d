"""Writers for files, tables, topics and external stores."""
