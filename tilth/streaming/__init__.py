"""Structured Streaming jobs for incoming files, records and samples.

Field data can arrive weeks late and must still be processed, so these jobs do not use watermarks. State
is kept in the output tables, mostly partitioned by day, rather than in an unbounded state store. Each
micro-batch therefore reads only the affected days, shuffles only the existing rows that match its keys, and
writes only what changed. Results do not depend on arrival order or batch size.

Every job takes a streaming DataFrame and an ``output`` directory and returns the running query. The query
stops after processing all available data, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
Restarting a job with the same directory resumes it from its checkpoint.
"""
