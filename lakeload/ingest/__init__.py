"""Jobs that move tables between a database, file storage and the catalog."""
