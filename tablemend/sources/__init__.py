"""Sources and sinks: declared schemas, table snapshots, text dumps and the database's file store."""
