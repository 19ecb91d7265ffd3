"""DataFrame-to-DataFrame building blocks of the event jobs."""
