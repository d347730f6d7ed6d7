"""Click sources and result sinks: topics, folders, tables and saved runs."""
