"""Data sources and sinks: input tables, lake layers, topics and warehouses."""
