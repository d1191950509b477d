"""Named jobs that write output tables. Each returns its main result.

Jobs never modify their input files. They maintain versioned tables in `output_dir`, so they can be interrupted
at any point and safely rerun. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `*_sql.py` with equivalent DuckDB SQL, which the tests use as a reference
implementation.
"""
