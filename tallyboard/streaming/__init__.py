"""Structured Streaming jobs that update reports and tables as files arrive.

Sales rows can arrive months late and must still be counted, so no job uses a watermark. Small
aggregates use Spark's state store; state that grows with the input is stored in Parquet. Each job
is a class that exposes its output tables as attributes. Restarting a job with the same folder
resumes it from its checkpoint.
"""
