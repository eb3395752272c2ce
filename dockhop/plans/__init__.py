"""End-to-end jobs that compose the operators, from reading inputs to writing results."""
