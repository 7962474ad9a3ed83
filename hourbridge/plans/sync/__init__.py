"""The sync pipeline: its steps, the restartable runner that executes them, and the jobs built on it."""
