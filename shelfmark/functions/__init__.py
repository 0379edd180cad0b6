"""Column expressions shared by the jobs: ids, instants, promotion lists and the wire format."""
