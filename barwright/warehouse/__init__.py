"""Storage for trades, snapshots and bar levels, and the jobs that load and repair them."""
