"""The jobs. Each takes a session and the folder of input tables, and returns its result.

A job that publishes also takes `output_dir` and writes into a subfolder named after itself.
Without one, it writes to a new scratch folder on shared storage, which makes it a dry run.
"""
