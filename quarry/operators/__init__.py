"""Reusable DataFrame operators: quality checks as violation frames, dense ordered keys, spreading narrow inputs."""
