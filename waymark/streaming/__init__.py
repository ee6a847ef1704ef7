"""Structured Streaming jobs that incrementally update tables as events arrive.

One job cleans raw events into the clean events table; downstream jobs stream from that table. Each
gives the same result as its batch counterpart, regardless of late data or micro-batch boundaries.
There are no watermarks: client clocks can be skewed by years, and a single future-dated event
would advance the watermark and cause subsequent events to be dropped. State therefore grows with
the number of distinct keys and is stored in RocksDB.
"""
