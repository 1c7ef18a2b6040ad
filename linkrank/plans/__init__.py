"""Query plan utilities for the operators: checkpointing, co-partitioning, salted joins and distributed sorting."""
