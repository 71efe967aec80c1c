"""Column expressions: time arithmetic, the event codec and tokenizing."""
