"""DataFrame-to-DataFrame operators of the pipeline, from cleaning to scoring."""
