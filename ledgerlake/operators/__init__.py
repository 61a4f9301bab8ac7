"""DataFrame operators: ``DataFrame -> DataFrame`` steps the jobs compose."""
