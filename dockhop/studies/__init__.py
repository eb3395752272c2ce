"""Supporting analyses: what-if sweeps, plan outcomes, the network, trips and data quality."""
