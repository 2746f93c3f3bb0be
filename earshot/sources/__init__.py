"""Raw sources with declared schemas, stored tables and named relations."""
