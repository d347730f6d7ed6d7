"""File-based batch jobs. Each can be interrupted and safely rerun."""
