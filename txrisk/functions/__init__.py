"""Column expressions shared by all jobs. None of them runs Python on the executors."""
