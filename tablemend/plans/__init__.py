"""Migration orchestration: the jobs in each step, running and resuming steps, and schema upgrades."""
