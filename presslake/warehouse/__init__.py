"""Load the gold layer into the warehouse, build and test its models, and sync the replica."""
