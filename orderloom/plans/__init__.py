"""The warehouse jobs: cleaning, modelling, full and incremental loads, merges and recovery."""
