"""Structured Streaming jobs that watch directories for new Parquet files.

Each job stores its checkpoint and tables in one directory and can be stopped at any time.
Restarting from that directory neither loses nor duplicates rows. No job uses a watermark:
results are exact even with late, duplicate or out-of-order data.
"""
