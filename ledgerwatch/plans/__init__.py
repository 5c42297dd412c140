"""Multi-step plans: incremental maintenance of the tables and whole refresh runs."""
