"""Streaming queries that update the daily results as files arrive.

Source rows can arrive weeks late, so no stream uses a watermark: results are independent of arrival
order, batch boundaries and restarts. The trade-off is that state is never evicted, so the
recommended session settings store it on disk.
"""
