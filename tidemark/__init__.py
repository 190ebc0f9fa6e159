"""tidemark: event analytics on Spark, in batch and as streams.

Every operator is a plain function from DataFrames to DataFrames built on
Spark SQL built-ins, so Catalyst plans, prunes and pushes down the work.
Jobs under :mod:`tidemark.plans` bind operators to a folder of Parquet
tables; :mod:`tidemark.streaming` runs the same logic on arriving files.
"""

from tidemark.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
