"""Column expressions shared by the operators (JSON, text, headers, routing)."""
