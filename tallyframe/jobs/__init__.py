"""Multi-step batch jobs that persist their results. They take DataFrames or paths, and an output directory."""
