"""DataFrame operators: cleaning, run batches, merges, reports and analyses."""
