"""Nine data models in three layers: staging (cleaning), intermediate (business logic) and marts (reporting)."""
