"""Writers: replace, append, truncate-and-insert, partitioned and clustered tables, JDBC."""
