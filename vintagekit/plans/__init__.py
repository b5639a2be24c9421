"""Composite jobs: the processing pass, its append-only store, and ready-made jobs over a tables folder."""
