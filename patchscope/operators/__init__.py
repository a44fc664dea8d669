"""DataFrame-to-DataFrame building blocks; none of them collects data to the driver."""
