"""Reading feeds and tables, landing bronze, writing the pipeline's tables."""
