"""End-to-end jobs that chain operators, write results to an output directory and log key metrics."""
