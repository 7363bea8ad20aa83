"""Output sinks: write-once folders and the tables and search indices built on them."""
