"""Jobs that apply operators to stored tables. Each is safe to rerun after an interruption."""
