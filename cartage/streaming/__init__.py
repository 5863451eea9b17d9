"""Continuous and incremental transfers built on Structured Streaming.

Each job takes a streaming DataFrame and a checkpoint folder, and returns the started query.
By default the query processes the available data and stops; with a trigger interval it keeps
polling. Restarting from the same checkpoint neither loses nor duplicates rows.
"""
