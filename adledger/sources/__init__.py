"""Where data comes from: stored tables, the message stream, the shared event table."""
