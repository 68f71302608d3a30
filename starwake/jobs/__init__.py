"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output accept an `out` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that read the star schema accept either a directory of exported tables or a
warehouse directory. Run `python -m starwake run --help` to list all jobs.
"""
