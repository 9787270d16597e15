"""Table sources and sinks: directories, releases, archives, SQL scripts and databases."""
