"""DataFrame -> DataFrame steps. None of them triggers a Spark action."""
