"""Reading and writing: source tables, lake layers, zone lookup, JDBC, catalog, landing."""
