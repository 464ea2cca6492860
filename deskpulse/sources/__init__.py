"""Data sources and sinks: exports, landing files, the warehouse and scratch tables."""
