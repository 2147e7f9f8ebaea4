"""Data lake batch jobs: full and incremental loads from bronze to silver to gold."""
