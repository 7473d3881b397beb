"""Streaming jobs that update tables as shop extracts arrive, instead of waiting for the next scheduled run.

Extracts can arrive weeks late and out of order, so no job sets a watermark or drops late data. Each job produces the
same final table regardless of arrival order, micro-batch size or restarts.
"""
