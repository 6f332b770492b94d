"""DataFrame -> DataFrame building blocks of the pipeline and its analyses."""
