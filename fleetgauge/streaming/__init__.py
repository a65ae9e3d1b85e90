"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job takes a stream and an output folder. It processes the available data and returns, or keeps running if
`every` is a trigger interval such as "1 minute". When restarted on the same folder, it resumes from its checkpoint.
No job uses a watermark, because entries can arrive months late and must never be dropped.
"""
