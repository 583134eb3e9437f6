"""Jobs that load raw data into typed tables and transfer tables to and from relational databases."""
