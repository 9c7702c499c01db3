"""Streaming jobs that incrementally update a stored result as rows arrive.

Each module has a function that takes any streaming DataFrame and a folder and returns a stream
writer to start with the trigger of your choice. An accompanying job feeds the stream from an input
table: the first run processes all rows, and later runs process only newly added rows.
"""
