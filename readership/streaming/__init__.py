"""Structured Streaming jobs over file streams.

* ``jobs``      - the streaming reports.
* ``changelog`` - stateful aggregations written as append-only change logs.
* ``recount``   - a sink that lands each micro-batch and recounts what it affected.
"""
