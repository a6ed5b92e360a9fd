"""Input readers and output writers. All paths are passed as arguments and may be on any file system Spark supports."""
